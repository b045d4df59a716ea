SELECT
    table_name, count(original) AS rows_before, count(delivered) AS rows_after,
    count(row_id) - rows_after AS keys_removed, count(row_id) - rows_before AS keys_added
FROM ${source_tables}
LEFT JOIN ${first_and_last_states} USING (table_name)
GROUP BY table_name
