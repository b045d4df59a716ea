SELECT
    customer_id, measure, latest_value::DECIMAL(12, 2) AS latest_value, age_group,
    cume_dist() OVER (PARTITION BY measure, age_group ORDER BY latest_value) AS peer_share,
    cume_dist() OVER (PARTITION BY measure ORDER BY latest_value) AS overall_share
FROM (FROM ${latest_measurements} JOIN ${stg_customers} USING (customer_id))
UNPIVOT (latest_value FOR measure IN (bmi, systolic_pressure, glucose_level, ldl_cholesterol))
