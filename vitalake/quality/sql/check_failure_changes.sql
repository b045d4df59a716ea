SELECT
    table_name, column_name, check_name, earlier.failures AS failures_before, later.failures,
    later.failures > earlier.failures AS worsened
FROM ${raw_check_failures} earlier
JOIN (
    WITH customers AS ${merged_customers},
        medical_checkups AS ${merged_checkups},
        blood_pressure_readings AS ${merged_pressure_readings},
        blood_sugar_readings AS ${merged_glucose_readings},
        cholesterol_readings AS ${merged_lipid_readings},
        sodium_readings AS ${merged_sodium_readings}
    SELECT * FROM ${raw_check_failures}
) later USING (table_name, column_name, check_name)
