SELECT DISTINCT
    reading_id, checkup_id, glucose_level, measurement_type,
    measurement_time, notes, created_at
FROM lab_readings_snapshot
WHERE table_name = 'blood_sugar_readings'
