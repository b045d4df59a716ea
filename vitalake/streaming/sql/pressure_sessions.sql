WITH gaps AS (
    SELECT *, measurement_time - lag(measurement_time) OVER (PARTITION BY checkup_id ORDER BY measurement_time) AS gap
    FROM blood_pressure_readings
    WHERE COLUMNS(['checkup_id', 'measurement_time', 'systolic_pressure', 'diastolic_pressure']) IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 30 MINUTES) OVER (PARTITION BY checkup_id ORDER BY measurement_time) AS sitting
    FROM gaps
)
SELECT
    checkup_id, min(measurement_time) AS session_start, max(measurement_time) AS session_end,
    count(*) AS reading_count, avg(systolic_pressure) AS mean_systolic, avg(diastolic_pressure) AS mean_diastolic
FROM numbered
GROUP BY checkup_id, sitting
