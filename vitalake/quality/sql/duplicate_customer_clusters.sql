WITH RECURSIVE people AS ${cleaned_identities}, links (one, other) AS (
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (email)
    UNION SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (first_name, last_name, date_of_birth)
), reachable (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM people
    UNION SELECT customer_id, other FROM reachable JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
