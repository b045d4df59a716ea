WITH measured AS (
    SELECT measure, batch_no, (state ->> measure)::DECIMAL(12, 2) AS x, count(*) AS n
    FROM (FROM ${source_rows} UNION BY NAME FROM ${batch_rows}), ${measure_scales}
    WHERE (state ->> measure) IS NOT NULL
    GROUP BY ALL
), side_by_side AS (
    SELECT measure, batch.batch_no, x,
        sum(if(measured.batch_no = batch.batch_no, n, 0))::BIGINT AS new,
        sum(if(measured.batch_no IS NULL, n, 0))::BIGINT AS old
    FROM (SELECT DISTINCT measure, batch_no FROM measured WHERE batch_no IS NOT NULL) batch
    JOIN measured USING (measure)
    GROUP BY ALL
), curves AS (
    SELECT measure, batch_no,
        (sum(new) OVER whole)::BIGINT AS value_count,
        (sum(old) OVER whole)::BIGINT AS earlier_count,
        sum(old) OVER so_far / earlier_count - sum(new) OVER so_far / value_count AS gap
    FROM side_by_side
    WINDOW whole AS (PARTITION BY measure, batch_no), so_far AS (PARTITION BY measure, batch_no ORDER BY x)
)
SELECT
    measure, batch_no, value_count, earlier_count,
    if(-min(gap) > max(gap), min(gap), max(gap)) AS shift,
    abs(shift) >= 0.05 AND 2 * exp(-2 * shift * shift / (1 / value_count + 1 / earlier_count)) < 0.001 AS has_drifted
FROM curves
WHERE earlier_count > 0
GROUP BY 1, 2, 3, 4
