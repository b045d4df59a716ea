SELECT
    table_name,
    count(row_id) - count(original) AS inserted,
    count(*) FILTER (original != delivered) AS updated,
    count(original) - updated AS unchanged,
    count(row_id) AS row_count
FROM ${source_tables}
LEFT JOIN ${first_and_last_states} USING (table_name)
GROUP BY table_name
