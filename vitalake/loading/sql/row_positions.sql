SELECT table_name, row_id, cursor_time AS sort_time, row_number() OVER (
    PARTITION BY table_name ORDER BY epoch_us(cursor_time) * if(table_name = 'customers', 1, -1) NULLS LAST, row_id
) AS row_position
FROM ${source_rows}
