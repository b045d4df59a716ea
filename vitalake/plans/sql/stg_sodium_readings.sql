WITH levels AS (
    SELECT *,
        sodium_level AS n,
        abs(n - 140) AS distance,
        ifnull(test_type, 'Standard')
            IN ('Standard', 'Basic Metabolic Panel', 'Comprehensive Metabolic Panel', 'Electrolyte Panel') AS known
    FROM sodium_readings
)
SELECT
    reading_id, checkup_id, sodium_level, trim(ifnull(test_type, 'Standard')) AS test_type, measurement_time,
    trim(notes) AS notes,
    if(distance <= 5, 'Normal', if(n < 140, 'Hyponatremia', 'Hypernatremia')) AS sodium_category,
    CASE WHEN distance <= 5 THEN 'Normal'
         WHEN distance < 6 THEN 'Unknown'
         WHEN n < 125 THEN 'Severe Hyponatremia'
         WHEN n < 140 THEN 'Mild-Moderate Hyponatremia'
         WHEN n <= 160 THEN 'Mild-Moderate Hypernatremia'
         ELSE 'Severe Hypernatremia' END AS severity_category,
    CASE WHEN n BETWEEN 130 AND 150 THEN 'Low'
         WHEN n BETWEEN 125 AND 160 THEN 'Moderate'
         WHEN n BETWEEN 120 AND 170 THEN 'High'
         ELSE 'Critical' END AS clinical_risk_level,
    distance <= 5 AS is_normal_range,
    greatest(distance - 5, 0)::DECIMAL(7, 2) AS deviation_from_normal,
    treatment_urgency, potential_causes, monitoring_recommendation,
    n NOT BETWEEN 100 AND 200 OR NOT known AS data_quality_flag,
    distance::DECIMAL(7, 2) AS distance_from_optimal,
    if(distance <= 5, 10 * (n - 135), NULL)::DECIMAL(5, 2) AS normal_range_percentile,
    created_at
FROM levels
JOIN ${sodium_care_guidance} USING (reading_id)
