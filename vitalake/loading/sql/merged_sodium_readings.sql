SELECT DISTINCT ON (reading_id) * EXCLUDE (batch_no)
FROM (FROM main.sodium_readings UNION ALL BY NAME FROM sodium_readings_batches)
ORDER BY batch_no DESC NULLS LAST
