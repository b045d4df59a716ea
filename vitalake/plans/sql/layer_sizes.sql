WITH published AS (
    SELECT table_name AS relation_name, state FROM ${source_rows}
    UNION ALL SELECT 'stg_customers', to_json(t) FROM ${stg_customers} t
    UNION ALL SELECT 'stg_medical_checkups', to_json(t) FROM ${stg_medical_checkups} t
    UNION ALL SELECT 'stg_blood_pressure_readings', to_json(t) FROM ${stg_blood_pressure_readings} t
    UNION ALL SELECT 'stg_blood_sugar_readings', to_json(t) FROM ${stg_blood_sugar_readings} t
    UNION ALL SELECT 'stg_cholesterol_readings', to_json(t) FROM ${stg_cholesterol_readings} t
    UNION ALL SELECT 'stg_sodium_readings', to_json(t) FROM ${stg_sodium_readings} t
    UNION ALL SELECT 'dim_customers', to_json(t) FROM ${dim_customers} t
    UNION ALL SELECT 'clinical_risk_profile', to_json(t) FROM ${clinical_risk_profile} t
), relations AS (
    SELECT 'raw' AS layer, table_name AS relation_name FROM ${source_tables}
    UNION ALL SELECT 'staging', 'stg_' || table_name FROM ${source_tables}
    UNION ALL SELECT 'analytics', unnest(['dim_customers', 'clinical_risk_profile'])
)
SELECT
    layer, relation_name, count(state) AS row_count,
    coalesce(sum(len([name FOR name IN json_keys(state) IF name != 'specimen' AND (state ->> name) IS NULL])), 0)::BIGINT
        AS null_cells
FROM relations
LEFT JOIN published USING (relation_name)
GROUP BY ALL
