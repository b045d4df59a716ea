SELECT
    primary_clinical_recommendation,
    (row_number() OVER (
        PARTITION BY primary_clinical_recommendation
        ORDER BY composite_risk_score DESC, profile.latest_checkup_date, customer_id
    ))::INT AS list_position,
    customer_id, email, composite_risk_score, care_priority, profile.latest_checkup_date
FROM ${clinical_risk_profile} profile
JOIN ${dim_customers} USING (customer_id)
WHERE engagement_status IN ('Overdue', 'Inactive') AND primary_clinical_recommendation != 'Continue Routine Monitoring'
QUALIFY list_position <= 100
