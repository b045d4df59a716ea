-- What each staged checkup and reading of a known customer adds to the composite score while it is the latest.
WITH entries (kind, weight, checkup_id, id, level, flagged) AS (
    SELECT 'bmi', 0.15, checkup_id, checkup_id, health_risk_level, false FROM ${stg_medical_checkups}
    UNION ALL SELECT 'pressure', 0.25, checkup_id, reading_id, bp_risk_level, data_quality_flag
    FROM ${stg_blood_pressure_readings}
    UNION ALL SELECT 'glucose', 0.25, checkup_id, reading_id, glucose_risk_level, data_quality_flag
    FROM ${stg_blood_sugar_readings}
    UNION ALL SELECT 'lipids', 0.25, checkup_id, reading_id, cardiovascular_risk_level, data_quality_flag
    FROM ${stg_cholesterol_readings}
    UNION ALL SELECT 'sodium', 0.10, checkup_id, reading_id, clinical_risk_level, data_quality_flag
    FROM ${stg_sodium_readings}
)
SELECT customer_id, kind, checkup_date, id, flagged, weight * ifnull(points, 0) AS part
FROM entries
JOIN ${usable_checkups} USING (checkup_id)
JOIN customers USING (customer_id)
LEFT JOIN ${risk_points} USING (level)
