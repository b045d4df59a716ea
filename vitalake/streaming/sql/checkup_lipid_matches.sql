SELECT
    checkup.checkup_id, customer_id, checkup_date, reading_id, ldl_cholesterol, result.created_at AS result_created_at
FROM medical_checkups checkup
LEFT JOIN cholesterol_readings result ON result.checkup_id = checkup.checkup_id
    AND result.created_at BETWEEN checkup_date AND checkup_date + INTERVAL 24 HOURS
WHERE checkup_date IS NOT NULL
