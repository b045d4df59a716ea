WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY coalesce(updated_at, created_at) NULLS FIRST, customer_id) AS recency
    FROM ${stg_customers}
    JOIN ${duplicate_customer_clusters} USING (customer_id)
)
SELECT
    cluster_id, count(*) AS registrations, min(created_at) AS first_registered_at,
    arg_max(first_name, recency) FILTER (len(first_name) > 0) AS first_name,
    arg_max(last_name, recency) FILTER (len(last_name) > 0) AS last_name,
    arg_max(email, recency) FILTER (regexp_matches(email, '(?s).@.')) AS email,
    arg_max(date_of_birth, recency) FILTER (date_of_birth BETWEEN '1900-01-02' AND '2024-08-31') AS date_of_birth,
    arg_max(gender, recency) FILTER (gender IN ('Male', 'Female', 'Other', 'Prefer not to say')) AS gender
FROM ranked
GROUP BY cluster_id
