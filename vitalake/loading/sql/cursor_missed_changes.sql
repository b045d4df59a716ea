SELECT table_name, row_id, if(cells IS NULL, 'missing', 'stale') AS problem, last_batch_no
FROM ${first_and_last_states}
LEFT JOIN (
    SELECT DISTINCT ON (table_name, row_id) * FROM ${cursor_decisions} WHERE taken ORDER BY batch_no DESC NULLS LAST
) USING (table_name, row_id)
WHERE last_batch_no IS NOT NULL AND cells IS DISTINCT FROM delivered
