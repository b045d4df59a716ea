WITH customers AS ${merged_customers},
    medical_checkups AS ${merged_checkups},
    blood_pressure_readings AS ${merged_pressure_readings},
    blood_sugar_readings AS ${merged_glucose_readings},
    cholesterol_readings AS ${merged_lipid_readings},
    sodium_readings AS ${merged_sodium_readings}
SELECT * FROM ${clinical_risk_profile}
