WITH people AS (
    SELECT
        age_group AS age, composite_risk_score AS score, bmi,
        if(profile.gender IN ('Male', 'Female', 'Other', 'Prefer not to say'), profile.gender, 'Unknown') AS stated
    FROM ${clinical_risk_profile} profile
    JOIN ${stg_customers} USING (customer_id)
)
SELECT
    ifnull(age, 'All') AS age_group, ifnull(stated, 'All') AS gender, count(*) AS customer_count,
    count(bmi) AS examined_count, count(*) FILTER (score >= 1.5) AS high_risk_count,
    avg(score) FILTER (bmi IS NOT NULL) AS mean_score
FROM people
GROUP BY CUBE (age, stated)
