WITH checkups AS ${stg_medical_checkups}, staged (table_name, row_id, column_name, found, low, high) AS (
    SELECT 'stg_customers', customer_id, 'age_years', age_years, 0, 150 FROM ${stg_customers}
    UNION ALL SELECT 'stg_medical_checkups', checkup_id, 'bmi', bmi, 10, 80 FROM checkups
    UNION ALL SELECT 'stg_medical_checkups', checkup_id, 'height_cm', height_cm, 50, 250 FROM checkups
    UNION ALL SELECT 'stg_medical_checkups', checkup_id, 'weight_kg', weight_kg, 10, 500 FROM checkups
    UNION ALL SELECT 'stg_cholesterol_readings', reading_id, 'total_hdl_ratio', total_hdl_ratio, 1, 15
    FROM ${lipid_ratios}
    UNION ALL SELECT 'stg_sodium_readings', reading_id, 'sodium_level', sodium_level, 100, 200 FROM sodium_readings
)
SELECT table_name, row_id, column_name, found::DECIMAL(12, 2) AS found_value, if(found < low, 'below', 'above') AS side
FROM staged
WHERE found NOT BETWEEN low AND high
