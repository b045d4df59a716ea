WITH earlier_profiles AS (
    WITH medical_checkups AS (FROM main.medical_checkups WHERE checkup_date < '2023-01-01')
    FROM ${clinical_risk_profile} WHERE bmi IS NOT NULL
), critical AS (
    SELECT checkup_id FROM ${stg_blood_pressure_readings} WHERE bp_risk_level = 'Critical'
    UNION SELECT checkup_id FROM ${stg_blood_sugar_readings} WHERE glucose_risk_level LIKE 'Critical%'
    UNION SELECT checkup_id FROM ${stg_cholesterol_readings} WHERE cardiovascular_risk_level = 'Very High'
    UNION SELECT checkup_id FROM ${stg_sodium_readings} WHERE clinical_risk_level = 'Critical'
), outcomes AS (
    SELECT customer_id, care_priority, count(critical.checkup_id) > 0 AS turned_critical
    FROM earlier_profiles
    JOIN ${dated_checkups} USING (customer_id)
    LEFT JOIN critical USING (checkup_id)
    WHERE day >= '2023-01-01'
    GROUP BY ALL
)
SELECT
    care_priority, count(*) AS customer_count, count(*) FILTER (turned_critical) AS critical_count,
    avg(turned_critical::INT) AS critical_share,
    critical_share / (SELECT nullif(avg(turned_critical::INT), 0) FROM outcomes) AS lift
FROM outcomes
GROUP BY care_priority
