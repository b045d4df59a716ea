SELECT DISTINCT ON (customer_id) * EXCLUDE (batch_no)
FROM (FROM main.customers UNION ALL BY NAME FROM customers_batches)
ORDER BY batch_no DESC NULLS LAST
