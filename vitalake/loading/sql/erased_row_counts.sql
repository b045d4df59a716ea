WITH merged AS ${merged_rows}, closed AS (
    SELECT row_id AS customer_id FROM merged
    WHERE table_name = 'customers' AND row_id NOT IN (SELECT customer_id FROM customers_snapshot)
)
SELECT
    customer_id, count(DISTINCT checkup.row_id) AS checkups_erased,
    count(*) FILTER (reading.table_name = 'blood_pressure_readings') AS bp_erased,
    count(*) FILTER (reading.table_name = 'blood_sugar_readings') AS glucose_erased,
    count(*) FILTER (reading.table_name = 'cholesterol_readings') AS lipid_erased,
    count(*) FILTER (reading.table_name = 'sodium_readings') AS sodium_erased
FROM closed
LEFT JOIN (FROM merged WHERE table_name = 'medical_checkups') checkup ON checkup.parent_id = customer_id
LEFT JOIN (FROM merged WHERE table_name LIKE '%readings') reading ON reading.parent_id = checkup.row_id
GROUP BY customer_id
