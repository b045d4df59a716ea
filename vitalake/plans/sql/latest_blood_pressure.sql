SELECT DISTINCT ON (customer_id) customer_id, checkup_date, staged.*
FROM ${stg_blood_pressure_readings} staged
JOIN ${customer_checkups} USING (checkup_id)
ORDER BY checkup_date DESC NULLS LAST, reading_id DESC
