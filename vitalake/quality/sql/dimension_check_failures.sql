SELECT * FROM ${model_check_failures} WHERE table_name = 'dim_customers'
