WITH months AS (
    SELECT
        measure, date_trunc('month', measurement_time)::DATE AS month_start, count(*) AS value_count,
        avg(measured_value) AS mean_value, stddev_samp(measured_value) AS stddev_value
    FROM ${measured_values}
    WHERE measurement_time IS NOT NULL
    GROUP BY ALL
)
SELECT months.*, months.mean_value / nullif(earlier.mean_value, 0) AS year_ratio
FROM months
LEFT JOIN months earlier
    ON earlier.measure = months.measure AND earlier.month_start + INTERVAL 1 YEAR = months.month_start
