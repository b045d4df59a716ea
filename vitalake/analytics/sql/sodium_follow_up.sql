WITH levels AS (
    SELECT
        reading_id, customer_id, measurement_time AS taken, sodium_level,
        CASE WHEN sodium_level NOT BETWEEN 125 AND 160 THEN 4
             WHEN abs(sodium_level - 140) > 10 THEN 24
             WHEN abs(sodium_level - 140) >= 6 THEN 72 END AS due_hours
    FROM sodium_readings
    JOIN ${customer_checkups} USING (checkup_id)
    WHERE sodium_level IS NOT NULL AND measurement_time IS NOT NULL
)
SELECT DISTINCT ON (levels.reading_id)
    levels.* EXCLUDE (taken), later.reading_id AS next_reading_id, later.sodium_level AS next_level,
    CASE WHEN later.taken <= levels.taken + to_hours(levels.due_hours) THEN 'on_time'
         WHEN later.taken IS NULL THEN 'none' ELSE 'late' END AS outcome
FROM levels
LEFT JOIN levels later ON later.customer_id = levels.customer_id AND later.taken > levels.taken
WHERE levels.due_hours IS NOT NULL
ORDER BY later.taken, later.reading_id
