SELECT table_name, row_id, column_name, state ->> column_name AS cell
FROM ${source_rows}
JOIN ${source_columns} USING (table_name)
