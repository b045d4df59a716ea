WITH scale AS ${risk_points}, scored AS (
    SELECT
        customer_id, age_years, gender, latest.* EXCLUDE (customer_id),
        ifnull((SELECT points FROM scale WHERE level = bmi_health_risk), 0) AS bmi_risk_score,
        ifnull((SELECT points FROM scale WHERE level = bp_risk_level), 0) AS bp_risk_score,
        ifnull((SELECT points FROM scale WHERE level = glucose_risk_level), 0) AS glucose_risk_score,
        ifnull((SELECT points FROM scale WHERE level = cholesterol_cardiovascular_risk), 0) AS cholesterol_risk_score,
        ifnull((SELECT points FROM scale WHERE level = sodium_risk_level), 0) AS sodium_risk_score
    FROM ${stg_customers}
    JOIN ${latest_measurements} latest USING (customer_id)
)
SELECT *,
    (0.15 * bmi_risk_score + 0.25 * (bp_risk_score + glucose_risk_score + cholesterol_risk_score)
        + 0.10 * sodium_risk_score)::DECIMAL(3, 2) AS composite_risk_score,
    CASE WHEN composite_risk_score < 0.5 THEN 'Low Risk'
         WHEN composite_risk_score < 1.5 THEN 'Moderate Risk'
         WHEN composite_risk_score < 2.5 THEN 'High Risk'
         ELSE 'Critical Risk' END AS overall_risk_category,
    CASE WHEN indicates_diabetes THEN 'Diabetes Management Required'
         WHEN indicates_prediabetes THEN 'Prediabetes Monitoring Required'
         WHEN bp_risk_score >= 2 THEN 'Hypertension Management Required'
         WHEN cholesterol_risk_score >= 2 THEN 'Cholesterol Management Required'
         WHEN sodium_risk_score >= 2 THEN 'Electrolyte Management Required'
         WHEN bmi_risk_score = 2 THEN 'Weight Management Recommended'
         ELSE 'Continue Routine Monitoring' END AS primary_clinical_recommendation,
    CASE WHEN composite_risk_score < 0.5 THEN 'Routine Care'
         WHEN composite_risk_score < 1.5 THEN 'Standard Care'
         WHEN composite_risk_score < 2.5 THEN 'Priority Care'
         ELSE 'Immediate Care' END AS care_priority
FROM scored
