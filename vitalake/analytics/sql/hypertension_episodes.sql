WITH days AS (
    SELECT customer_id, measurement_time::DATE AS day, max(s) AS peak, avg(s) >= 140 OR avg(d) >= 90 AS high
    FROM ${timed_pressures}
    GROUP BY ALL
), runs AS (
    SELECT *,
        max(day) OVER (PARTITION BY customer_id) AS last_measured,
        row_number() OVER (PARTITION BY customer_id ORDER BY day)
            - row_number() OVER (PARTITION BY customer_id, high ORDER BY day) AS run
    FROM days
)
SELECT
    customer_id, min(day) AS first_day, max(day) AS last_day, count(*) AS measured_days, max(peak) AS peak_systolic,
    last_day = last_measured AS is_ongoing
FROM runs
WHERE high
GROUP BY customer_id, run, last_measured
HAVING measured_days >= 3
