SELECT
    lower(trim(email)) AS email, count(*) AS customer_count, count(DISTINCT customers.email) AS raw_spellings,
    min(customer_id) AS first_customer_id
FROM customers
GROUP BY 1
HAVING count(customers.email) > 1
