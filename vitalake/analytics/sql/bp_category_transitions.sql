WITH visits AS (
    SELECT customer_id, checkup_date, checkup_id, arg_max(bp_category, reading_id) AS to_category
    FROM ${stg_blood_pressure_readings}
    JOIN ${dated_checkups} USING (checkup_id)
    GROUP BY ALL
), steps AS (
    SELECT *, lag(to_category) OVER (PARTITION BY customer_id ORDER BY checkup_date, checkup_id) AS from_category
    FROM visits
)
SELECT
    from_category, to_category, count(*) AS transition_count, count(DISTINCT customer_id) AS customer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share
FROM steps
WHERE from_category IS NOT NULL
GROUP BY 1, 2
