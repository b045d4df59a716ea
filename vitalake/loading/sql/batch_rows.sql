-- The rows of all later extracts, repeats included, in the shape of source_rows.
SELECT 'customers' AS table_name, customer_id AS row_id, updated_at AS cursor_time, to_json(t) AS state, batch_no
FROM customers_batches t
UNION ALL SELECT 'medical_checkups', checkup_id, checkup_date, to_json(t), batch_no FROM medical_checkups_batches t
UNION ALL SELECT 'blood_pressure_readings', reading_id, created_at, to_json(t), batch_no
FROM blood_pressure_readings_batches t
UNION ALL SELECT 'blood_sugar_readings', reading_id, created_at, to_json(t), batch_no
FROM blood_sugar_readings_batches t
UNION ALL SELECT 'cholesterol_readings', reading_id, created_at, to_json(t), batch_no
FROM cholesterol_readings_batches t
UNION ALL SELECT 'sodium_readings', reading_id, created_at, to_json(t), batch_no FROM sodium_readings_batches t
