SELECT DISTINCT * FROM blood_sugar_readings_batches
