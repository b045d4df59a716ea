WITH visits AS (SELECT checkup_id, customer_id FROM ${customer_checkups}), fasting AS (
    SELECT customer_id, reading_id AS glucose_reading_id, glucose_level, measurement_time AS glucose_time
    FROM blood_sugar_readings JOIN visits USING (checkup_id)
    WHERE measurement_type = 'fasting' AND glucose_level IS NOT NULL
)
SELECT DISTINCT ON (reading_id)
    reading_id, visits.customer_id, measurement_time, glucose_reading_id, glucose_level, glucose_time
FROM cholesterol_readings
JOIN visits USING (checkup_id)
LEFT JOIN fasting ON fasting.customer_id = visits.customer_id
    AND glucose_time BETWEEN measurement_time - INTERVAL 365 DAYS AND measurement_time
ORDER BY glucose_time DESC, glucose_reading_id DESC
