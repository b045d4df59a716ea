WITH measured AS (
    SELECT *, weight_kg::DOUBLE / (height_cm::DOUBLE / 100) ^ 2 AS b FROM ${usable_checkups}
)
SELECT
    checkup_id, customer_id, checkup_date, ifnull(checkup_type, 'General') AS checkup_type, trim(notes) AS notes,
    height_cm, weight_kg,
    (round(100 * b) / 100)::DECIMAL(5, 2) AS bmi,
    CASE WHEN b < 18.5 THEN 'Underweight'
         WHEN b <= 24.9 THEN 'Normal weight'
         WHEN b BETWEEN 25 AND 29.9 THEN 'Overweight'
         WHEN b BETWEEN 30 AND 34.9 THEN 'Obesity Class I'
         WHEN b BETWEEN 35 AND 39.9 THEN 'Obesity Class II'
         WHEN b >= 40 THEN 'Obesity Class III'
         ELSE 'Unknown' END AS bmi_category,
    CASE WHEN b < 18.5 OR b >= 30 THEN 'High'
         WHEN b <= 24.9 THEN 'Low'
         WHEN b BETWEEN 25 AND 29.9 THEN 'Moderate'
         ELSE 'Unknown' END AS health_risk_level,
    created_at
FROM measured
