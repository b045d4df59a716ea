WITH needs AS (
    SELECT customer_id, unnest(['blood_pressure', 'glucose', 'cholesterol']) AS panel, unnest([
        CASE WHEN has_hypertension_risk OR has_high_cardiovascular_risk THEN 6 WHEN has_diabetes_indicators THEN 12 END,
        CASE WHEN has_diabetes_indicators THEN 6 WHEN has_prediabetes_indicators THEN 12 END,
        CASE WHEN has_high_cholesterol_risk OR has_diabetes_indicators THEN 12 END
    ]) AS retest_months
    FROM ${dim_customers}
), taken (checkup_id, panel) AS (
    SELECT checkup_id, 'blood_pressure' FROM ${stg_blood_pressure_readings}
    UNION SELECT checkup_id, 'glucose' FROM ${stg_blood_sugar_readings}
    UNION SELECT checkup_id, 'cholesterol' FROM ${stg_cholesterol_readings}
), tests AS (
    SELECT customer_id, panel, max(day) AS last_tested FROM taken JOIN ${dated_checkups} USING (checkup_id) GROUP BY ALL
)
SELECT *, (DATE '2024-08-31' - (last_tested + to_months(retest_months))::DATE)::INT AS days_overdue
FROM needs
LEFT JOIN tests USING (customer_id, panel)
WHERE retest_months IS NOT NULL AND coalesce(days_overdue, 1) > 0
