-- Whether a cursor-based load takes each state. Source rows count as taken.
WITH states AS ${row_states}, marks AS (
    SELECT table_name, batch_no, (
        SELECT max(cursor_time) FROM states earlier
        WHERE earlier.table_name = batch.table_name AND ifnull(earlier.batch_no < batch.batch_no, true)
    ) AS mark
    FROM (SELECT DISTINCT table_name, batch_no FROM states) batch
)
SELECT *, ifnull(mark IS NULL OR cursor_time >= mark, false) AS taken
FROM states
LEFT JOIN marks USING (table_name, batch_no)
