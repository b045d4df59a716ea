SELECT
    customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name, lower(trim(email)) AS email,
    date_of_birth, gender,
    2024 - year(date_of_birth) AS age_years,
    CASE WHEN age_years IS NULL THEN 'Unknown'
         WHEN age_years < 18 THEN 'Minor'
         WHEN age_years < 35 THEN 'Young Adult'
         WHEN age_years < 55 THEN 'Middle Age'
         WHEN age_years < 65 THEN 'Pre-Senior'
         ELSE 'Senior' END AS age_group,
    created_at, updated_at
FROM customers
