SELECT customer_id, finding, composite_risk_score, care_priority
FROM (
    SELECT
        customer_id, composite_risk_score, care_priority,
        (systolic_pressure >= 180 OR diastolic_pressure >= 120) AND bp_risk_level != 'Critical' AS masked_crisis,
        bmi_health_risk = 'Unknown' AS bmi_gap,
        glucose_risk_level = 'Unknown' AS glucose_unrated,
        glucose_risk_level = 'Low' AS low_glucose,
        bmi IS NULL AS never_examined,
        bmi IS NOT NULL AND systolic_pressure + glucose_level + total_cholesterol + sodium_level IS NULL
            AS missing_panel
    FROM ${clinical_risk_profile}
)
UNPIVOT (applies FOR finding IN (masked_crisis, bmi_gap, glucose_unrated, low_glucose, never_examined, missing_panel))
WHERE applies
