SELECT reading_id, customer_id, measurement_time, systolic_pressure AS s, diastolic_pressure AS d
FROM blood_pressure_readings
JOIN ${customer_checkups} USING (checkup_id)
WHERE s IS NOT NULL AND d IS NOT NULL AND measurement_time IS NOT NULL
