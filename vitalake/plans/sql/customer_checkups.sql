SELECT * FROM ${usable_checkups} WHERE customer_id IS NOT NULL
