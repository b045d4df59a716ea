SELECT
    table_name, ifnull(batch_no, 0) AS load_id, count(*) AS row_count, count(DISTINCT row_id) AS distinct_keys,
    min(row_id) AS min_key, max(row_id) AS max_key
FROM (FROM ${source_rows} UNION ALL BY NAME FROM ${batch_rows})
GROUP BY ALL
