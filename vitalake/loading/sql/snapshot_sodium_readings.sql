SELECT DISTINCT
    reading_id, checkup_id, sodium_level, test_type,
    measurement_time, notes, created_at, specimen
FROM lab_readings_snapshot
WHERE table_name = 'sodium_readings'
