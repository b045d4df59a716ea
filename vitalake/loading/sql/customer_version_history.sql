WITH states AS (
    SELECT DISTINCT customer_id, batch_no, struct_pack(first_name, last_name, email, date_of_birth, gender) AS details
    FROM (FROM customers UNION ALL BY NAME FROM customers_batches)
), versions AS (
    FROM states
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY batch_no NULLS FIRST)
)
SELECT
    customer_id, (row_number() OVER history)::INT AS version_no, details.*, ifnull(batch_no, 0) AS valid_from_batch,
    lead(batch_no) OVER history AS valid_to_batch, valid_to_batch IS NULL AS is_current
FROM versions
WINDOW history AS (PARTITION BY customer_id ORDER BY batch_no NULLS FIRST)
