WITH delivered AS (SELECT DISTINCT * FROM ${batch_rows}), arrivals AS (
    SELECT table_name AS parent_table, row_id AS parent_id, min(coalesce(batch_no, -1e10)) AS arrived_in
    FROM (FROM ${source_rows} UNION ALL BY NAME FROM delivered)
    GROUP BY ALL
), cells AS (
    SELECT batch_no, table_name, column_name, check_name, state ->> column_name AS cell
    FROM delivered
    JOIN ${raw_check_failures} USING (table_name)
    WHERE check_name != 'unique'
)
SELECT
    batch_no, table_name, column_name, check_name,
    count(*) FILTER (CASE
        WHEN check_name = 'not_null' THEN cell IS NULL
        WHEN check_name = 'relationships' THEN cell IS NOT NULL AND (arrived_in IS NULL OR arrived_in > batch_no)
        WHEN column_name = 'gender' THEN cell NOT IN ('Male', 'Female', 'Other', 'Prefer not to say')
        ELSE cell NOT IN ('fasting', 'random', 'post_meal', 'oral_glucose_tolerance')
    END) AS failures,
    failures = 0 AS passed
FROM cells
LEFT JOIN arrivals
    ON parent_id::VARCHAR = cell AND parent_table = if(column_name = 'customer_id', 'customers', 'medical_checkups')
GROUP BY 1, 2, 3, 4
