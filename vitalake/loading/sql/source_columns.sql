SELECT table_name, column_name, data_type, ordinal_position
FROM information_schema.columns
WHERE table_name IN (
    'customers', 'medical_checkups',
    'blood_pressure_readings', 'blood_sugar_readings', 'cholesterol_readings', 'sodium_readings'
)
