WITH models (model_name, origin, row_count, flagged_rows) AS (
    SELECT 'stg_customers', 'customers', count(*), NULL FROM ${stg_customers}
    UNION ALL SELECT 'stg_medical_checkups', 'medical_checkups', count(*), NULL FROM ${stg_medical_checkups}
    UNION ALL SELECT 'stg_blood_pressure_readings', 'blood_pressure_readings', count(*),
        count(*) FILTER (data_quality_flag) FROM ${stg_blood_pressure_readings}
    UNION ALL SELECT 'stg_blood_sugar_readings', 'blood_sugar_readings', count(*),
        count(*) FILTER (data_quality_flag) FROM ${stg_blood_sugar_readings}
    UNION ALL SELECT 'stg_cholesterol_readings', 'cholesterol_readings', count(*),
        count(*) FILTER (data_quality_flag) FROM ${stg_cholesterol_readings}
    UNION ALL SELECT 'stg_sodium_readings', 'sodium_readings', count(*),
        count(*) FILTER (data_quality_flag) FROM ${stg_sodium_readings}
    UNION ALL SELECT 'dim_customers', 'customers', count(*), NULL FROM ${dim_customers}
    UNION ALL SELECT 'clinical_risk_profile', 'customers', count(*), NULL FROM ${clinical_risk_profile}
)
SELECT
    model_name,
    if(model_name LIKE 'stg%', 'staging', 'analytics') AS layer,
    if(model_name LIKE 'stg%', 'view', 'table') AS materialization,
    row_count,
    (SELECT count(*) FROM ${source_rows} WHERE table_name = origin) - row_count AS dropped_rows,
    flagged_rows
FROM models
