SELECT * FROM medical_checkups WHERE height_cm > 0 AND weight_kg > 0
