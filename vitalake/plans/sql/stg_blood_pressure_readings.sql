WITH complete AS (
    SELECT *, systolic_pressure AS s, diastolic_pressure AS d, heart_rate AS p
    FROM blood_pressure_readings
    WHERE s IS NOT NULL AND d IS NOT NULL AND p IS NOT NULL
)
SELECT
    reading_id, checkup_id, systolic_pressure, diastolic_pressure, heart_rate, measurement_time, trim(notes) AS notes,
    CASE WHEN s < 120 AND d < 80 THEN 'Normal'
         WHEN s < 130 AND d < 80 THEN 'Elevated'
         WHEN s BETWEEN 130 AND 139 OR d BETWEEN 80 AND 89 THEN 'High Blood Pressure Stage 1'
         WHEN s BETWEEN 140 AND 179 OR d BETWEEN 90 AND 119 THEN 'High Blood Pressure Stage 2'
         ELSE 'Hypertensive Crisis' END AS bp_category,
    CASE bp_category
        WHEN 'Normal' THEN 'Low'
        WHEN 'Elevated' THEN 'Low-Moderate'
        WHEN 'High Blood Pressure Stage 1' THEN 'Moderate'
        WHEN 'High Blood Pressure Stage 2' THEN 'High'
        ELSE 'Critical' END AS bp_risk_level,
    CASE WHEN p < 60 THEN 'Bradycardia' WHEN p <= 100 THEN 'Normal' ELSE 'Tachycardia' END AS heart_rate_category,
    CASE WHEN s >= 180 OR d >= 120 OR p > 120 THEN 'Critical'
         WHEN s >= 140 OR d >= 90 OR p NOT BETWEEN 50 AND 110 THEN 'High'
         WHEN s >= 130 OR d >= 80 OR p NOT BETWEEN 55 AND 105 THEN 'Moderate'
         WHEN s >= 120 OR p NOT BETWEEN 60 AND 100 THEN 'Low-Moderate'
         ELSE 'Low' END AS overall_cardiovascular_risk,
    s <= d OR s NOT BETWEEN 70 AND 300 OR d NOT BETWEEN 40 AND 200 OR p NOT BETWEEN 30 AND 250 AS data_quality_flag,
    created_at
FROM complete
