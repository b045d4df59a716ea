SELECT * FROM ${model_check_failures} WHERE table_name NOT LIKE 'stg%'
