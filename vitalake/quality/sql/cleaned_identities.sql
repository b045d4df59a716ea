SELECT customer_id, date_of_birth, nullif(lower(trim(COLUMNS(['first_name', 'last_name', 'email']))), '') AS "\0"
FROM customers
