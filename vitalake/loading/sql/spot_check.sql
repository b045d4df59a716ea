SELECT table_name, row_id, text_value, number_value::DECIMAL(12, 2) AS number_value, created_at
FROM (
    SELECT 'customers', customer_id, last_name, NULL, created_at FROM customers
    UNION ALL SELECT 'medical_checkups', checkup_id, notes, weight_kg, created_at FROM medical_checkups
    UNION ALL SELECT
        table_name, reading_id, notes, coalesce(systolic_pressure, glucose_level, total_cholesterol, sodium_level),
        created_at
    FROM ${all_readings}
) AS checked (table_name, row_id, text_value, number_value, created_at)
