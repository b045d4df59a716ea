SELECT DISTINCT ON (checkup_id) * REPLACE (ifnull(batch_no, 0) AS batch_no)
FROM (FROM main.medical_checkups UNION ALL BY NAME FROM medical_checkups_batches) states
ORDER BY states.batch_no DESC NULLS LAST
