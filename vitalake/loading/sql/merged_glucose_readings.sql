SELECT DISTINCT ON (reading_id) * EXCLUDE (batch_no)
FROM (FROM main.blood_sugar_readings UNION ALL BY NAME FROM blood_sugar_readings_batches)
ORDER BY batch_no DESC NULLS LAST
