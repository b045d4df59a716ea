WITH findings (checkup_id, finding) AS (
    SELECT checkup_id, 'weight' FROM ${stg_medical_checkups} WHERE health_risk_level = 'High'
    UNION SELECT checkup_id, 'pressure' FROM ${stg_blood_pressure_readings} WHERE bp_risk_level IN ('High', 'Critical')
    UNION SELECT checkup_id, 'heart' FROM ${stg_blood_pressure_readings}
        WHERE overall_cardiovascular_risk IN ('High', 'Critical')
    UNION SELECT checkup_id, 'diabetes' FROM ${stg_blood_sugar_readings} WHERE indicates_diabetes
    UNION SELECT checkup_id, 'prediabetes' FROM ${stg_blood_sugar_readings} WHERE indicates_prediabetes
    UNION SELECT checkup_id, 'lipids' FROM ${stg_cholesterol_readings} WHERE cardiovascular_risk_level LIKE '%High'
), lifetime AS (
    SELECT customer_id, list_distinct(list(finding)) AS found
    FROM customers
    LEFT JOIN ${usable_checkups} USING (customer_id)
    LEFT JOIN findings USING (checkup_id)
    GROUP BY ALL
)
SELECT
    customer_id, first_name, last_name, email, date_of_birth, gender, age_years, age_group,
    total_checkups, latest_checkup_date, first_checkup_date, engagement_status, avg_bmi, avg_bmi_category,
    list_contains(found, 'weight')::INT AS has_high_health_risk,
    list_contains(found, 'pressure')::INT AS has_hypertension_risk,
    list_contains(found, 'heart')::INT AS has_high_cardiovascular_risk,
    list_contains(found, 'diabetes')::INT AS has_diabetes_indicators,
    list_contains(found, 'prediabetes')::INT AS has_prediabetes_indicators,
    list_contains(found, 'lipids')::INT AS has_high_cholesterol_risk,
    len(found)::INT AS total_risk_flags,
    if(len(found) = 0, 'Low Risk', if(len(found) <= 2, 'Moderate Risk', 'High Risk')) AS overall_risk_category,
    days_as_patient, created_at AS customer_created_at
FROM ${stg_customers}
JOIN ${customer_checkup_metrics} USING (customer_id)
JOIN lifetime USING (customer_id)
