SELECT *, checkup_date::DATE AS day FROM ${customer_checkups} WHERE checkup_date IS NOT NULL
