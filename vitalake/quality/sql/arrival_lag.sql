WITH lags AS (
    SELECT
        table_name, date_trunc('month', created_at)::DATE AS month_start,
        floor((epoch_us(created_at) - epoch_us(measurement_time)) * 0.000001)::BIGINT AS seconds
    FROM ${all_readings}
    WHERE seconds IS NOT NULL
)
SELECT
    table_name, month_start, count(*) AS reading_count,
    count(*) FILTER (seconds < 0) AS negative_count, count(*) FILTER (seconds > 86400) AS late_count,
    list(seconds ORDER BY seconds)[ceil(0.5 * count(*))::INT] AS median_lag_seconds,
    list(seconds ORDER BY seconds)[ceil(0.99 * count(*))::INT] AS p99_lag_seconds,
    max(seconds) AS max_lag_seconds
FROM lags
GROUP BY table_name, month_start
