SELECT
    reading_id, customer_id, measurement_time, count(*) OVER recent AS window_readings,
    avg(s) OVER recent AS mean_systolic, avg(d) OVER recent AS mean_diastolic
FROM ${timed_pressures}
WINDOW recent AS (
    PARTITION BY customer_id ORDER BY epoch_us(measurement_time) RANGE 90 * 86400000000 - 1 PRECEDING
)
