SELECT 'medical_checkups' AS table_name, checkup_id AS row_id, customer_id AS parent_id, 'parent_missing' AS reason
FROM medical_checkups ANTI JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL
UNION ALL
SELECT
    table_name, reading_id, checkup_id,
    if(checkup_id IN (SELECT checkup_id FROM medical_checkups), 'parent_dropped', 'parent_missing')
FROM ${all_readings} ANTI JOIN ${usable_checkups} USING (checkup_id)
WHERE checkup_id IS NOT NULL
