SELECT
    checkup_id, customer_id,
    count(*) FILTER (table_name = 'blood_pressure_readings') AS bp_readings,
    count(*) FILTER (table_name = 'blood_sugar_readings') AS glucose_readings,
    count(*) FILTER (table_name = 'cholesterol_readings') AS lipid_readings,
    count(*) FILTER (table_name = 'sodium_readings') AS sodium_readings,
    count(DISTINCT table_name)::INT AS panels_taken,
    avg(systolic_pressure) AS mean_systolic, max(glucose_level) AS max_glucose, max(ldl_cholesterol) AS max_ldl,
    min(sodium_level) AS min_sodium, max(sodium_level) AS max_sodium
FROM ${usable_checkups}
LEFT JOIN ${all_readings} USING (checkup_id)
GROUP BY ALL
