WITH panels AS (
    SELECT customer_id, day, reading_id, ldl FROM ${complete_lipid_panels} JOIN ${dated_checkups} USING (checkup_id)
), baselines AS (
    SELECT DISTINCT ON (customer_id) customer_id, day AS baseline_day, ldl AS baseline_ldl
    FROM panels
    WHERE ldl >= 190
    ORDER BY day, reading_id DESC
)
SELECT DISTINCT ON (baselines.customer_id)
    baselines.*, day AS follow_up_day, ldl AS follow_up_ldl, ldl::DOUBLE / baseline_ldl AS ldl_ratio
FROM baselines
LEFT JOIN panels ON panels.customer_id = baselines.customer_id AND day - baseline_day BETWEEN 90 AND 730
ORDER BY abs(day - baseline_day - 365), day, reading_id DESC
