-- The rows of all six tables in one shape. state holds every column as JSON.
SELECT 'customers' AS table_name, customer_id AS row_id, updated_at AS cursor_time, to_json(t) AS state FROM customers t
UNION ALL SELECT 'medical_checkups', checkup_id, checkup_date, to_json(t) FROM medical_checkups t
UNION ALL SELECT 'blood_pressure_readings', reading_id, created_at, to_json(t) FROM blood_pressure_readings t
UNION ALL SELECT 'blood_sugar_readings', reading_id, created_at, to_json(t) FROM blood_sugar_readings t
UNION ALL SELECT 'cholesterol_readings', reading_id, created_at, to_json(t) FROM cholesterol_readings t
UNION ALL SELECT 'sodium_readings', reading_id, created_at, to_json(t) FROM sodium_readings t
