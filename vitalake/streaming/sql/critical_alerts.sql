WITH critical (panel, reading_id, checkup_id, measurement_time) AS (
    SELECT 'blood_pressure', reading_id, checkup_id, measurement_time FROM ${stg_blood_pressure_readings}
    WHERE systolic_pressure >= 180 OR diastolic_pressure >= 120 OR heart_rate > 120
    UNION ALL SELECT 'glucose', reading_id, checkup_id, measurement_time FROM blood_sugar_readings
    WHERE glucose_level < 54 AND measurement_type IS NOT NULL
       OR glucose_level > 400 AND measurement_type NOT IN ('fasting', 'random', 'post_meal', 'oral_glucose_tolerance')
    UNION ALL SELECT 'cholesterol', reading_id, checkup_id, measurement_time FROM ${complete_lipid_panels}
    WHERE ldl >= 190 OR tg >= 500
    UNION ALL SELECT 'sodium', reading_id, checkup_id, measurement_time FROM sodium_readings
    WHERE sodium_level NOT BETWEEN 120 AND 170
)
SELECT panel, reading_id, checkup_id, customer_id, measurement_time
FROM critical
LEFT JOIN medical_checkups USING (checkup_id)
