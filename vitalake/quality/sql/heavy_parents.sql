SELECT
    table_name, parent_id, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS total_rows
FROM (
    SELECT table_name, checkup_id AS parent_id FROM ${all_readings}
    UNION ALL SELECT 'medical_checkups', customer_id FROM medical_checkups
)
WHERE parent_id IS NOT NULL
GROUP BY table_name, parent_id
QUALIFY estimated_rows * 100 >= total_rows
