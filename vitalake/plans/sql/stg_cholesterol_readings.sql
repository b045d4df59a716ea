WITH panels AS (
    SELECT *, ldl < 100 AND hdl >= 60 AND tg < 150 AS ideal FROM ${complete_lipid_panels}
)
SELECT
    reading_id, checkup_id, total_cholesterol, ldl_cholesterol, hdl_cholesterol, triglycerides, fasting_hours,
    measurement_time, trim(notes) AS notes,
    total_cholesterol_category, ldl_cholesterol_category, hdl_cholesterol_category, triglycerides_category,
    CASE WHEN ldl >= 190 OR tg >= 500 THEN 'Very High'
         WHEN ldl >= 160 OR hdl < 40 AND tg >= 200 THEN 'High'
         WHEN ideal THEN 'Low'
         ELSE 'Moderate' END AS cardiovascular_risk_level,
    hdl < 40 AND tg >= 150 AS metabolic_syndrome_indicator,
    total_hdl_ratio, ldl_hdl_ratio, ratio_risk_category,
    CASE WHEN ldl >= 190 THEN 'Statin Recommended'
         WHEN ldl >= 160 AND hdl < 40 THEN 'Consider Statin + Lifestyle'
         WHEN ldl >= 130 OR tg >= 200 THEN 'Lifestyle Changes'
         WHEN ideal THEN 'Continue Current Approach'
         ELSE 'Monitor' END AS treatment_recommendation,
    total NOT BETWEEN 100 AND 500 OR ldl NOT BETWEEN 40 AND 400 OR hdl NOT BETWEEN 20 AND 150
        OR tg NOT BETWEEN 30 AND 2000 OR ldl + hdl > total AS data_quality_flag,
    fasting_status, created_at
FROM panels
JOIN ${lipid_categories} USING (reading_id)
JOIN ${lipid_ratios} USING (reading_id)
