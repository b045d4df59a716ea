SELECT DISTINCT
    reading_id, checkup_id, total_cholesterol, ldl_cholesterol, hdl_cholesterol, triglycerides, fasting_hours,
    measurement_time, notes, created_at
FROM lab_readings_snapshot
WHERE table_name = 'cholesterol_readings'
