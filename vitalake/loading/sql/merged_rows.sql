-- The last state of every key, in the shape of source_rows, with the id of its parent.
SELECT DISTINCT ON (table_name, row_id) *,
    CASE table_name WHEN 'customers' THEN NULL
                    WHEN 'medical_checkups' THEN (state ->> 'customer_id')
                    ELSE (state ->> 'checkup_id') END::BIGINT AS parent_id
FROM (FROM ${source_rows} UNION ALL BY NAME FROM ${batch_rows})
ORDER BY batch_no DESC NULLS LAST
