WITH measures AS (
    SELECT unnest([
        'systolic_pressure', 'diastolic_pressure', 'heart_rate', 'glucose_level',
        'total_cholesterol', 'ldl_cholesterol', 'hdl_cholesterol', 'triglycerides', 'sodium_level'
    ]) AS measure
), staged AS (
    FROM ${stg_blood_pressure_readings}
    UNION ALL BY NAME FROM ${stg_blood_sugar_readings}
    UNION ALL BY NAME FROM ${stg_cholesterol_readings}
    UNION ALL BY NAME FROM ${stg_sodium_readings}
), means AS (
    SELECT checkup_id, measure, avg((to_json(staged) ->> measure)::DECIMAL(12, 2)) AS mean
    FROM staged, measures
    WHERE NOT data_quality_flag
    GROUP BY ALL
    HAVING mean IS NOT NULL
), points AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.mean AS x, b.mean AS y
    FROM means a JOIN means b USING (checkup_id)
)
SELECT
    measure_a, measure_b, count(x) AS checkup_count,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM (SELECT a.measure AS measure_a, b.measure AS measure_b FROM measures a JOIN measures b ON a.measure < b.measure)
LEFT JOIN points USING (measure_a, measure_b)
GROUP BY ALL
