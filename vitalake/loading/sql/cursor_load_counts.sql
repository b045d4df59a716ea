WITH decisions AS ${cursor_decisions}, batches AS (
    SELECT
        table_name, batch_no, mark, count(*) FILTER (taken) AS rows_taken, count(*) FILTER (NOT taken) AS rows_skipped
    FROM decisions
    WHERE batch_no IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT row_id) FROM decisions
    WHERE taken AND table_name = batches.table_name AND ifnull(batch_no <= batches.batch_no, true)
) AS rows_after
FROM batches
