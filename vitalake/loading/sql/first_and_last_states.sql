SELECT
    table_name, row_id, max(batch_no) AS last_batch_no,
    any_value(cells) FILTER (batch_no IS NULL) AS original, arg_max(cells, batch_no) AS delivered
FROM ${row_states}
GROUP BY ALL
