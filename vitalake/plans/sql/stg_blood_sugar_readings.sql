WITH banded AS (
    SELECT *,
        glucose_level AS g,
        measurement_type IN ('fasting', 'random', 'post_meal', 'oral_glucose_tolerance') AS known,
        measurement_type = 'post_meal' AS after_meal,
        measurement_type = 'fasting' AS fasting,
        known AND if(fasting, g BETWEEN 70 AND 99, g < 140) AS normal,
        known AND if(fasting, g BETWEEN 100 AND 125, g BETWEEN 140 AND 199) AS raised,
        known AND if(fasting, g >= 126, g >= 200) AS high
    FROM blood_sugar_readings
    WHERE glucose_level IS NOT NULL AND measurement_type IS NOT NULL
)
SELECT
    reading_id, checkup_id, glucose_level, lower(trim(measurement_type)) AS measurement_type, measurement_time,
    trim(notes) AS notes,
    CASE WHEN known AND g < 70 THEN 'Hypoglycemia'
         WHEN normal THEN 'Normal'
         WHEN raised AND after_meal THEN 'Elevated'
         WHEN raised THEN 'Prediabetes'
         WHEN high AND after_meal THEN 'High'
         WHEN high THEN 'Diabetes'
         ELSE 'Unknown' END AS glucose_category,
    CASE WHEN g < 54 THEN 'Critical Low'
         WHEN g < 70 THEN 'Low'
         WHEN normal THEN 'Normal'
         WHEN raised THEN 'Moderate'
         WHEN high THEN 'High'
         WHEN g > 400 THEN 'Critical High'
         ELSE 'Unknown' END AS glucose_risk_level,
    normal AS is_normal_range,
    high AND NOT after_meal AS indicates_diabetes,
    raised AND NOT after_meal AS indicates_prediabetes,
    g NOT BETWEEN 20 AND 600 OR NOT known AS data_quality_flag,
    created_at
FROM banded
