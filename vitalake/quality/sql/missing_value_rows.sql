SELECT table_name, row_id, column_name
FROM ${source_cells}
WHERE cell IS NULL
  AND column_name NOT IN ('created_at', 'updated_at', 'notes', 'checkup_type', 'fasting_hours', 'test_type')
