-- The declared checks of the eight models. Each list holds columns that are checked alike.
WITH declared (table_name, check_names, column_names) AS (
    VALUES
        ('stg_customers', 'not_null unique', 'customer_id email'),
        ('stg_customers', 'not_null', 'first_name last_name date_of_birth'),
        ('stg_customers', 'not_null accepted_values', 'gender age_group'),
        ('stg_customers', 'not_null between', 'age_years'),
        ('stg_medical_checkups', 'not_null unique', 'checkup_id'),
        ('stg_medical_checkups', 'not_null relationships', 'customer_id'),
        ('stg_medical_checkups', 'not_null accepted_values', 'bmi_category health_risk_level'),
        ('stg_medical_checkups', 'not_null between', 'bmi height_cm weight_kg'),
        ('stg_blood_pressure_readings', 'not_null', 'data_quality_flag'),
        ('stg_blood_pressure_readings', 'not_null accepted_values',
            'bp_category bp_risk_level heart_rate_category overall_cardiovascular_risk'),
        ('stg_blood_sugar_readings', 'not_null', 'is_normal_range indicates_diabetes indicates_prediabetes'),
        ('stg_blood_sugar_readings', 'not_null accepted_values',
            'measurement_type glucose_category glucose_risk_level'),
        ('stg_cholesterol_readings', 'not_null accepted_values',
            'total_cholesterol_category ldl_cholesterol_category hdl_cholesterol_category triglycerides_category'),
        ('stg_cholesterol_readings', 'not_null accepted_values', 'cardiovascular_risk_level treatment_recommendation'),
        ('stg_cholesterol_readings', 'between', 'total_hdl_ratio'),
        ('stg_sodium_readings', 'not_null', 'is_normal_range treatment_urgency'),
        ('stg_sodium_readings', 'not_null accepted_values', 'sodium_category severity_category clinical_risk_level'),
        ('stg_sodium_readings', 'not_null between', 'sodium_level'),
        ('dim_customers', 'not_null unique', 'customer_id email'),
        ('dim_customers', 'not_null', 'first_name last_name date_of_birth gender customer_created_at'),
        ('dim_customers', 'not_null accepted_values', 'age_group engagement_status overall_risk_category'),
        ('dim_customers', 'not_null accepted_values',
            'has_high_health_risk has_hypertension_risk has_high_cardiovascular_risk'),
        ('dim_customers', 'not_null accepted_values',
            'has_diabetes_indicators has_prediabetes_indicators has_high_cholesterol_risk'),
        ('dim_customers', 'accepted_values', 'avg_bmi_category'),
        ('dim_customers', 'not_null between', 'age_years total_checkups total_risk_flags'),
        ('dim_customers', 'between', 'avg_bmi days_as_patient'),
        ('clinical_risk_profile', 'not_null unique relationships', 'customer_id'),
        ('clinical_risk_profile', 'not_null', 'age_years gender indicates_diabetes indicates_prediabetes'),
        ('clinical_risk_profile', 'not_null accepted_values',
            'overall_risk_category primary_clinical_recommendation care_priority'),
        ('clinical_risk_profile', 'accepted_values', 'bmi_category bp_category glucose_category sodium_category'),
        ('clinical_risk_profile', 'accepted_values', 'glucose_measurement_type treatment_recommendation'),
        ('clinical_risk_profile', 'not_null between', 'composite_risk_score'),
        ('clinical_risk_profile', 'between', 'bmi systolic_pressure diastolic_pressure heart_rate glucose_level'),
        ('clinical_risk_profile', 'between',
            'total_cholesterol ldl_cholesterol hdl_cholesterol triglycerides total_hdl_ratio sodium_level')
), with_reading_keys AS (
    FROM declared
    UNION SELECT table_name, 'not_null unique', 'reading_id' FROM declared WHERE table_name LIKE '%readings'
    UNION SELECT table_name, 'not_null relationships', 'checkup_id' FROM declared WHERE table_name LIKE '%readings'
)
SELECT table_name, column_name, unnest(split(check_names, ' ')) AS check_name
FROM (SELECT *, unnest(split(column_names, ' ')) AS column_name FROM with_reading_keys)
