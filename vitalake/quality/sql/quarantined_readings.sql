WITH staged (table_name, reading_id, flagged) AS (
    SELECT 'blood_pressure_readings', reading_id, data_quality_flag FROM ${stg_blood_pressure_readings}
    UNION ALL SELECT 'blood_sugar_readings', reading_id, data_quality_flag FROM ${stg_blood_sugar_readings}
    UNION ALL SELECT 'cholesterol_readings', reading_id, data_quality_flag FROM ${stg_cholesterol_readings}
    UNION ALL SELECT 'sodium_readings', reading_id, data_quality_flag FROM ${stg_sodium_readings}
)
SELECT
    table_name, reading_id, checkup_id,
    CASE WHEN flagged IS NULL THEN 'incomplete' WHEN height_cm IS NULL THEN 'no_checkup'
         WHEN flagged THEN 'implausible' END AS reason
FROM ${all_readings}
LEFT JOIN staged USING (table_name, reading_id)
LEFT JOIN ${usable_checkups} USING (checkup_id)
WHERE reason IS NOT NULL
