WITH history AS (
    SELECT
        customer_id, count(checkup_id) AS total_checkups,
        min(checkup_date) AS first_checkup_date, max(checkup_date) AS latest_checkup_date,
        sum(bmi * 100)::DOUBLE / (100 * count(bmi)) AS m
    FROM customers
    LEFT JOIN ${stg_medical_checkups} USING (customer_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (m),
    latest_checkup_date::DATE - first_checkup_date::DATE AS days_as_patient,
    CASE WHEN latest_checkup_date IS NULL THEN 'Never'
         WHEN latest_checkup_date >= '2024-05-31' THEN 'Recent'
         WHEN latest_checkup_date >= '2024-02-29' THEN 'Moderate'
         WHEN latest_checkup_date >= '2023-08-31' THEN 'Overdue'
         ELSE 'Inactive' END AS engagement_status,
    ifnull(round(100 * m) / 100, 0) AS avg_bmi,
    CASE WHEN m < 18.5 THEN 'Underweight'
         WHEN m <= 24.9 THEN 'Normal weight'
         WHEN m BETWEEN 25 AND 29.9 THEN 'Overweight'
         WHEN m >= 30 THEN 'Obese'
         ELSE 'Unknown' END AS avg_bmi_category
FROM history
