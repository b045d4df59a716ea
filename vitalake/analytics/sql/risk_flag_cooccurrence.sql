WITH flags AS (
    SELECT unnest([
        'has_high_health_risk', 'has_hypertension_risk', 'has_high_cardiovascular_risk',
        'has_diabetes_indicators', 'has_prediabetes_indicators', 'has_high_cholesterol_risk'
    ]) AS flag
), examined AS (
    SELECT to_json(dimension) AS customer FROM ${dim_customers} dimension WHERE total_checkups > 0
)
SELECT
    a.flag AS flag_a, b.flag AS flag_b,
    count(*) FILTER ((customer ->> a.flag) = '1') AS count_a,
    count(*) FILTER ((customer ->> b.flag) = '1') AS count_b,
    count(*) FILTER ((customer ->> a.flag) = '1' AND (customer ->> b.flag) = '1') AS count_both,
    count_both * count(customer) / nullif(count_a * count_b, 0) AS lift
FROM flags a
JOIN flags b ON a.flag < b.flag
LEFT JOIN examined ON true
GROUP BY 1, 2
