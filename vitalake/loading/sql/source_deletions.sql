SELECT table_name, row_id, parent_id, batch_no AS last_batch_no
FROM ${merged_rows}
ANTI JOIN ${snapshot_rows} USING (table_name, row_id)
