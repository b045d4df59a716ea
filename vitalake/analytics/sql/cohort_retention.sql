WITH visits AS (
    SELECT customer_id, day, date_trunc('quarter', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort_start
    FROM ${dated_checkups}
)
SELECT
    cohort_start, date_diff('quarter', cohort_start, day)::INT AS quarters_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM visits
JOIN (SELECT cohort_start, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_start)
GROUP BY 1, 2, 3
