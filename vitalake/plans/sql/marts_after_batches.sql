WITH customers AS ${merged_customers},
    medical_checkups AS ${merged_checkups},
    blood_pressure_readings AS ${merged_pressure_readings},
    blood_sugar_readings AS ${merged_glucose_readings},
    cholesterol_readings AS ${merged_lipid_readings},
    sodium_readings AS ${merged_sodium_readings}
SELECT
    customer_id, email, total_checkups, engagement_status, total_risk_flags,
    profile.latest_checkup_date, composite_risk_score, primary_clinical_recommendation, care_priority
FROM ${dim_customers}
JOIN ${clinical_risk_profile} profile USING (customer_id)
