-- The rows of all six snapshots, in the shape of source_rows.
WITH customers AS (FROM customers_snapshot),
    medical_checkups AS (FROM medical_checkups_snapshot),
    blood_pressure_readings AS (FROM blood_pressure_readings_snapshot),
    blood_sugar_readings AS ${snapshot_glucose_readings},
    cholesterol_readings AS ${snapshot_lipid_readings},
    sodium_readings AS ${snapshot_sodium_readings}
FROM ${source_rows}
