SELECT DISTINCT ON (customer_id) *
FROM ${stg_medical_checkups}
WHERE customer_id IS NOT NULL
ORDER BY checkup_date DESC NULLS LAST, checkup_id DESC
