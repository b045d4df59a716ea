-- Every state of every key once, as the list of its source columns' values. Source rows have no batch number.
SELECT DISTINCT table_name, row_id, batch_no, cursor_time, [(state ->> name) FOR name IN column_names] AS cells
FROM (FROM ${source_rows} UNION ALL BY NAME FROM ${batch_rows})
JOIN ${source_tables} USING (table_name)
