-- A rule can only give one of its own labels, so only codes that come from the source can be unaccepted.
WITH model_rows (table_name, state) AS (
    SELECT 'stg_customers', to_json(model) FROM ${stg_customers} model
    UNION ALL SELECT 'stg_medical_checkups', to_json(model) FROM ${stg_medical_checkups} model
    UNION ALL SELECT 'stg_blood_pressure_readings', to_json(model) FROM ${stg_blood_pressure_readings} model
    UNION ALL SELECT 'stg_blood_sugar_readings', to_json(model) FROM ${stg_blood_sugar_readings} model
    UNION ALL SELECT 'stg_cholesterol_readings', to_json(model) FROM ${stg_cholesterol_readings} model
    UNION ALL SELECT 'stg_sodium_readings', to_json(model) FROM ${stg_sodium_readings} model
    UNION ALL SELECT 'dim_customers', to_json(model) FROM ${dim_customers} model
    UNION ALL SELECT 'clinical_risk_profile', to_json(model) FROM ${clinical_risk_profile} model
), checks AS ${model_checks}, ranges (column_name, low, high) AS (
    VALUES
        ('age_years', 0, 150), ('height_cm', 50, 250), ('weight_kg', 10, 500), ('bmi', 10, 80),
        ('systolic_pressure', 60, 300), ('diastolic_pressure', 30, 200), ('heart_rate', 30, 220),
        ('glucose_level', 20, 600), ('total_cholesterol', 50, 600), ('ldl_cholesterol', 10, 400),
        ('hdl_cholesterol', 10, 150), ('triglycerides', 30, 2000), ('total_hdl_ratio', 1, 15),
        ('sodium_level', 100, 200), ('total_checkups', 0, 1000), ('avg_bmi', 0, 80), ('total_risk_flags', 0, 6),
        ('days_as_patient', 0, 36500), ('composite_risk_score', 0, 3)
), cells AS (
    SELECT checks.*, state ->> column_name AS cell, count(*) AS n
    FROM checks JOIN model_rows USING (table_name)
    GROUP BY ALL
), parents (parent_table, parent_cell) AS (
    SELECT table_name, cell FROM cells WHERE check_name = 'unique' AND column_name != 'email'
)
SELECT
    table_name, column_name, check_name,
    coalesce(sum(CASE
        WHEN cell IS NULL THEN if(check_name = 'not_null', n, 0)
        WHEN check_name = 'unique' AND n > 1 THEN 1
        WHEN check_name = 'relationships' AND parent_cell IS NULL THEN n
        WHEN check_name = 'between' AND try_cast(cell AS DOUBLE) NOT BETWEEN low AND high THEN n
        WHEN check_name = 'accepted_values' AND column_name = 'gender'
            AND cell NOT IN ('Male', 'Female', 'Other', 'Prefer not to say') THEN n
        WHEN check_name = 'accepted_values' AND column_name LIKE '%measurement_type'
            AND cell NOT IN ('fasting', 'random', 'post_meal', 'oral_glucose_tolerance') THEN n
    END), 0)::BIGINT AS failures,
    failures = 0 AS passed
FROM checks
LEFT JOIN cells USING (table_name, column_name, check_name)
LEFT JOIN ranges USING (column_name)
LEFT JOIN parents ON parent_cell = cell AND parent_table = CASE table_name
    WHEN 'stg_medical_checkups' THEN 'stg_customers'
    WHEN 'clinical_risk_profile' THEN 'dim_customers'
    ELSE 'stg_medical_checkups'
END
GROUP BY 1, 2, 3
