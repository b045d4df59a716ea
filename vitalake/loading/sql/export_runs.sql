WITH exported AS (SELECT 1 AS run_no, * FROM ${source_rows} UNION ALL SELECT 2, * FROM ${snapshot_rows})
SELECT
    run_no, table_name, run_no - 1::BIGINT AS load_id, count(row_id) AS row_count,
    coalesce(sum(len([name FOR name IN json_keys(state) IF (state ->> name) IS NULL])), 0)::BIGINT AS null_cells,
    min(row_id) AS min_key, max(row_id) AS max_key
FROM (SELECT unnest([1, 2]) AS run_no, table_name FROM ${source_tables})
LEFT JOIN exported USING (run_no, table_name)
GROUP BY ALL
