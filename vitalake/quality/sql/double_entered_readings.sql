SELECT table_name, reading_id, min(reading_id) OVER copies AS kept_reading_id, count(*) OVER copies AS copy_count
FROM ${all_readings}
WHERE checkup_id IS NOT NULL AND measurement_time IS NOT NULL
WINDOW copies AS (
    PARTITION BY table_name, checkup_id, measurement_time, systolic_pressure, diastolic_pressure, heart_rate,
        glucose_level, measurement_type, total_cholesterol, ldl_cholesterol, hdl_cholesterol, triglycerides,
        fasting_hours, sodium_level, test_type
)
QUALIFY reading_id != kept_reading_id
