WITH steps AS (
    SELECT *, lag(cells) OVER (PARTITION BY table_name, row_id ORDER BY batch_no NULLS FIRST) AS previous
    FROM ${row_states}
    JOIN ${source_tables} USING (table_name)
)
SELECT
    table_name, row_id, batch_no,
    CASE WHEN previous IS NULL THEN 'insert' WHEN cells IS DISTINCT FROM previous THEN 'update' ELSE 'unchanged' END
        AS change_type,
    CASE WHEN change_type = 'update'
         THEN array_to_string([name FOR name, i IN column_names IF cells[i] IS DISTINCT FROM previous[i]], ',')
         END AS changed_columns
FROM steps
WHERE batch_no IS NOT NULL
