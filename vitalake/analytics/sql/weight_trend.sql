SELECT
    customer_id, count(*) AS checkup_count,
    first(weight_kg ORDER BY checkup_date, checkup_id) AS first_weight_kg,
    last(weight_kg ORDER BY checkup_date, checkup_id) AS last_weight_kg,
    365.25 * regr_slope(weight_kg, day - DATE '2020-01-01') AS kg_per_year
FROM ${dated_checkups}
GROUP BY ALL
HAVING count(DISTINCT day) >= 3
