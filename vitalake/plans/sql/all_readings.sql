SELECT 'blood_pressure_readings' AS table_name, * FROM blood_pressure_readings
UNION ALL BY NAME SELECT 'blood_sugar_readings' AS table_name, * FROM blood_sugar_readings
UNION ALL BY NAME SELECT 'cholesterol_readings' AS table_name, * FROM cholesterol_readings
UNION ALL BY NAME SELECT 'sodium_readings' AS table_name, * FROM sodium_readings
