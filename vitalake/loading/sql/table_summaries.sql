SELECT
    table_name, 'loaded' AS status, count(DISTINCT row_id) AS row_count, len(column_names)::INT AS column_count,
    count(row_id) - count(cell) AS null_cells, min(row_id) AS min_key, max(row_id) AS max_key
FROM ${source_tables}
LEFT JOIN ${source_cells} USING (table_name)
GROUP BY ALL
