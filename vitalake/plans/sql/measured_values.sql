SELECT measure, reading_id, checkup_id, measurement_time, measured_value::DECIMAL(12, 2) AS measured_value
FROM ${all_readings}
UNPIVOT (measured_value FOR measure IN (
    systolic_pressure, diastolic_pressure, heart_rate, glucose_level,
    total_cholesterol, ldl_cholesterol, hdl_cholesterol, triglycerides, sodium_level
))
