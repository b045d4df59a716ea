SELECT * FROM ${row_positions}
WHERE table_name = 'medical_checkups' AND year(sort_time) >= 2020 AND row_position <= 5000
   OR table_name LIKE '%readings' AND row_position <= 10000
