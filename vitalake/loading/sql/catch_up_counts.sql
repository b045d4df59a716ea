WITH keys AS (
    SELECT
        table_name, row_id,
        any_value(cells) FILTER (batch_no IS NULL) AS original,
        arg_max({'cells': cells, 'cursor_time': cursor_time}, batch_no) AS delivered,
        max(max(cursor_time) FILTER (batch_no IS NULL)) OVER (PARTITION BY table_name) AS mark
    FROM ${row_states}
    GROUP BY 1, 2
), decided AS (
    SELECT table_name, original, if(mark IS NULL OR delivered.cursor_time >= mark, delivered.cells, NULL) AS taken
    FROM keys
)
SELECT
    table_name, 'loaded' AS status,
    count(taken) FILTER (original IS NULL) AS inserted,
    count(*) FILTER (original != taken) AS updated,
    count(original) + inserted AS row_count
FROM ${source_tables}
LEFT JOIN decided USING (table_name)
GROUP BY table_name
