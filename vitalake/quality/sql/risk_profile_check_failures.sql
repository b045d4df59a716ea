SELECT * FROM ${model_check_failures} WHERE table_name = 'clinical_risk_profile'
