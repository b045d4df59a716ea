SELECT table_name, row_id, column_name, cell AS found_value
FROM ${source_cells}
WHERE CASE column_name
    WHEN 'gender' THEN cell NOT IN ('Male', 'Female', 'Other', 'Prefer not to say')
    WHEN 'measurement_type' THEN cell NOT IN ('fasting', 'random', 'post_meal', 'oral_glucose_tolerance')
    WHEN 'test_type'
        THEN cell NOT IN ('Standard', 'Basic Metabolic Panel', 'Comprehensive Metabolic Panel', 'Electrolyte Panel')
END
