SELECT DISTINCT ON (reading_id) * EXCLUDE (batch_no)
FROM (FROM main.cholesterol_readings UNION ALL BY NAME FROM cholesterol_readings_batches)
ORDER BY batch_no DESC NULLS LAST
