-- One row per checkup of a known customer and flag that was tested at it.
WITH results (checkup_id, flag, is_raised) AS (
    SELECT checkup_id, 'has_high_health_risk', health_risk_level = 'High' FROM ${stg_medical_checkups}
    UNION SELECT checkup_id, 'has_hypertension_risk', bp_risk_level IN ('High', 'Critical')
        FROM ${stg_blood_pressure_readings}
    UNION SELECT checkup_id, 'has_high_cardiovascular_risk', overall_cardiovascular_risk IN ('High', 'Critical')
        FROM ${stg_blood_pressure_readings}
    UNION SELECT checkup_id, 'has_diabetes_indicators', indicates_diabetes FROM ${stg_blood_sugar_readings}
    UNION SELECT checkup_id, 'has_prediabetes_indicators', indicates_prediabetes FROM ${stg_blood_sugar_readings}
    UNION SELECT checkup_id, 'has_high_cholesterol_risk', cardiovascular_risk_level LIKE '%High'
        FROM ${stg_cholesterol_readings}
)
SELECT customer_id, date_of_birth, checkup_id, checkup_date, flag, bool_or(is_raised) AS is_raised
FROM results
JOIN ${usable_checkups} USING (checkup_id)
JOIN customers USING (customer_id)
GROUP BY ALL
