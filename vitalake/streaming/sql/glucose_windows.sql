SELECT
    (measurement_time::DATE - days_back::INT)::TIMESTAMP AS window_start, measurement_type, count(*) AS reading_count,
    avg(glucose_level) AS mean_glucose, max(glucose_level) AS max_glucose,
    count(*) FILTER (glucose_level < 70) AS low_count
FROM ${stg_blood_sugar_readings}, range(7) AS week (days_back)
WHERE measurement_time IS NOT NULL
GROUP BY ALL
