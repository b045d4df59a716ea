WITH cells AS ${source_cells}, checks AS (
    SELECT table_name, column_name, unnest([
        if(column_name IN ('created_at', 'updated_at', 'notes', 'checkup_type', 'fasting_hours', 'test_type'),
            NULL, 'not_null'),
        if(ordinal_position = 1 OR column_name = 'email', 'unique', NULL),
        if(column_name IN ('gender', 'measurement_type'), 'accepted_values', NULL),
        if(ordinal_position = 2 AND table_name != 'customers', 'relationships', NULL)
    ]) AS check_name
    FROM ${source_columns}
), findings (table_name, column_name, check_name) AS (
    SELECT table_name, column_name, 'not_null' FROM cells WHERE cell IS NULL
    UNION ALL SELECT table_name, column_name, 'unique' FROM cells GROUP BY 1, 2, cell HAVING count(cell) > 1
    UNION ALL SELECT table_name, column_name, 'accepted_values' FROM ${unaccepted_value_rows}
    UNION ALL SELECT table_name, if(table_name = 'medical_checkups', 'customer_id', 'checkup_id'), 'relationships'
    FROM ${orphan_rows} WHERE reason = 'parent_missing'
)
SELECT checks.*, count(findings.check_name) AS failures, failures = 0 AS passed
FROM checks
LEFT JOIN findings USING (table_name, column_name, check_name)
WHERE checks.check_name IS NOT NULL
GROUP BY 1, 2, 3
