SELECT table_name, row_id,
    CASE WHEN merged.state IS NULL THEN 'only_in_source'
         WHEN later.state IS NULL THEN 'only_in_warehouse'
         ELSE 'different' END AS difference
FROM ${merged_rows} merged
FULL JOIN ${snapshot_rows} later USING (table_name, row_id)
WHERE difference != 'different'
    OR len([name FOR name IN json_keys(later.state) IF (later.state ->> name) IS DISTINCT FROM (merged.state ->> name)]) > 0
