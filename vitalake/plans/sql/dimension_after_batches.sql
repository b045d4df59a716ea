WITH customers AS ${merged_customers},
    medical_checkups AS ${merged_checkups},
    blood_pressure_readings AS ${merged_pressure_readings},
    blood_sugar_readings AS ${merged_glucose_readings},
    cholesterol_readings AS ${merged_lipid_readings}
SELECT
    customer_id, email, total_checkups, latest_checkup_date, engagement_status, avg_bmi, total_risk_flags,
    overall_risk_category
FROM ${dim_customers}
