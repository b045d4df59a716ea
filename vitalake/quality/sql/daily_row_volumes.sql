WITH counts AS (
    SELECT table_name, (state ->> 'created_at')::TIMESTAMP::DATE AS day, count(*) AS n FROM ${source_rows} GROUP BY ALL
), calendar AS (
    SELECT table_name, unnest(generate_series(min(day), DATE '2024-08-31', INTERVAL 1 DAY))::DATE AS day
    FROM counts
    GROUP BY table_name
), days AS (
    SELECT table_name, day, coalesce(n, 0) AS row_count,
        CASE WHEN count(*) OVER weeks_before = 8 THEN median(coalesce(n, 0)) OVER weeks_before END AS expected_rows
    FROM calendar
    LEFT JOIN counts USING (table_name, day)
    WINDOW weeks_before AS (PARTITION BY table_name, dayofweek(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE
    WHEN expected_rows IS NULL THEN 'no_history'
    WHEN row_count < expected_rows / 2 AND sqrt(expected_rows) - sqrt(row_count) > 2 THEN 'low'
    WHEN row_count > expected_rows * 2 AND sqrt(row_count) - sqrt(expected_rows) > 2 THEN 'high'
    ELSE 'normal'
END AS verdict
FROM days
WHERE row_count > 0 OR expected_rows > 0
