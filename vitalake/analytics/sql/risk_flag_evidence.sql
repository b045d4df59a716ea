SELECT
    customer_id, flag, count(*) AS times_tested, count(*) FILTER (is_raised) AS times_raised,
    min(checkup_date) FILTER (is_raised) AS first_raised_at,
    max(checkup_date) FILTER (is_raised) AS last_raised_at,
    max(checkup_date) AS last_tested_at
FROM ${flag_tests}
GROUP BY ALL
HAVING bool_or(is_raised)
