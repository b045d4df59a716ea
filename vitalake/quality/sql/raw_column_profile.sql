SELECT
    table_name, column_name,
    ifnull(sum(n), 0)::BIGINT AS row_count,
    ifnull(max(n) FILTER (cell IS NULL), 0) AS null_count,
    count(cell) AS distinct_count,
    ifnull(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_count,
    (max(length(cell)) FILTER (data_type = 'VARCHAR'))::INT AS max_length
FROM ${source_columns}
LEFT JOIN (
    SELECT table_name, column_name, cell, count(*) AS n FROM ${source_cells} GROUP BY ALL
) USING (table_name, column_name)
GROUP BY ALL
