"""Descriptions of tables, views and columns, published as catalog comments."""

RELATION_DESCRIPTIONS = {
    "customers": "Every registration with the checkup service, as the source last delivered it.",
    "medical_checkups": "Every visit with the height and weight taken there, as the source last delivered it.",
    "blood_pressure_readings": "Every measurement of blood pressure and pulse, unchecked.",
    "blood_sugar_readings": "Every glucose test, unchecked.",
    "cholesterol_readings": "Every lipid panel, unchecked.",
    "sodium_readings": "Every sodium test, unchecked.",
    "stg_customers": "All customers, with tidied names and email, and their age on the reporting day.",
    "stg_medical_checkups": "The visits that have a positive height and weight, rated by body mass index.",
    "stg_blood_pressure_readings": "The readings that have both pressures and a pulse, staged and rated.",
    "stg_blood_sugar_readings": "The glucose tests that have a level and a type, rated for that type.",
    "stg_cholesterol_readings": "The panels that have all four lipid values, banded and rated.",
    "stg_sodium_readings": "The sodium tests that have a level, rated and with guidance for care.",
    "dim_customers": "One row per customer on their whole history: attendance, weight and the risks ever found.",
    "clinical_risk_profile": "One row per customer on their latest measurements, with scores and a care priority.",
}

_COLUMN_DESCRIPTIONS = {
    "customer_id": "The number under which the customer is registered.",
    "checkup_id": "The number of the visit.",
    "reading_id": "The number of the measurement, unique only within its kind.",
    "created_at": "When the row was entered at the source, in UTC.",
    "updated_at": "When the registration was last edited at the source, in UTC.",
    "processed_at": "When this row was computed.",
    "measurement_time": "When the measurement was taken, in UTC.",
    "notes": "Free remarks by the staff.",
    "data_quality_flag": "True if the values are implausible or a code is unknown. The row still counts.",
    "is_normal_range": "True if the level lies within the reference range of its test.",
    # Customers
    "first_name": "The customer's given name.",
    "last_name": "The customer's family name.",
    "email": "The contact address; several registrations may share one.",
    "date_of_birth": "The day on which the customer was born, as they stated it.",
    "gender": "The gender stated at registration.",
    "age_years": "The reporting year less the year of birth.",
    "age_group": "The stage of life, from Minor to Senior, that the age falls in.",
    "customer_created_at": "When the customer registered, in UTC.",
    # Checkups
    "checkup_date": "When the visit took place, in UTC.",
    "checkup_type": "The occasion of the visit, such as Annual or Follow-up.",
    "height_cm": "Body height in centimetres.",
    "weight_kg": "Body weight in kilograms.",
    "bmi": "Body mass index: kilograms per square metre of height.",
    "bmi_category": "The weight class of the body mass index; Unknown between two classes.",
    "health_risk_level": "The risk that the body mass index suggests, from Low to High.",
    # Blood pressure
    "systolic_pressure": "The upper blood pressure in mmHg.",
    "diastolic_pressure": "The lower blood pressure in mmHg.",
    "heart_rate": "The pulse in beats per minute.",
    "bp_category": "The stage of the blood pressure, from Normal to Hypertensive Crisis.",
    "bp_risk_level": "The risk that goes with the stage of the blood pressure, from Low to Critical.",
    "heart_rate_category": "Whether the pulse is slow, normal or fast.",
    "overall_cardiovascular_risk": "The gravest risk that either pressure or the pulse suggests.",
    # Glucose
    "glucose_level": "Blood sugar in mg/dL.",
    "measurement_type": "How the glucose was tested: fasting, at random, after a meal or after a sugar drink.",
    "glucose_measurement_type": "How the latest glucose level was tested.",
    "glucose_category": "The diagnostic band of the glucose level for its type of test.",
    "glucose_risk_level": "The risk that the glucose level suggests, from Critical Low to Critical High.",
    "indicates_diabetes": "True if a diagnostic glucose test is in the diabetic band.",
    "indicates_prediabetes": "True if a diagnostic glucose test is raised but below the diabetic band.",
    # Lipids
    "total_cholesterol": "All cholesterol in the blood, in mg/dL.",
    "ldl_cholesterol": "Low-density lipoprotein cholesterol in mg/dL; lower is better.",
    "hdl_cholesterol": "High-density lipoprotein cholesterol in mg/dL; higher is better.",
    "triglycerides": "Blood fats in mg/dL.",
    "fasting_hours": "Hours between the last meal and the blood sample.",
    "fasting_status": "Whether the fast was long enough for the panel to be trusted.",
    "total_cholesterol_category": "The band of total cholesterol, from Desirable to High.",
    "ldl_cholesterol_category": "The band of LDL, from Optimal to Very High.",
    "hdl_cholesterol_category": "The band of HDL, from Low to High.",
    "triglycerides_category": "The band of triglycerides, from Normal to Very High.",
    "cardiovascular_risk_level": "The risk that LDL, HDL and triglycerides suggest together.",
    "metabolic_syndrome_indicator": "True if HDL is low while triglycerides are raised.",
    "total_hdl_ratio": "Total cholesterol divided by HDL; null unless HDL is positive.",
    "ldl_hdl_ratio": "LDL divided by HDL; null unless HDL is positive.",
    "ratio_risk_category": "The risk band of total cholesterol divided by HDL.",
    "treatment_recommendation": "What the lipid panel calls for, from no change to a statin.",
    # Sodium
    "sodium_level": "Blood sodium in mEq/L.",
    "test_type": "The laboratory panel that the sodium test was part of.",
    "sodium_category": "Whether sodium is too low, normal or too high.",
    "severity_category": "The direction of a sodium imbalance, and whether it is severe.",
    "clinical_risk_level": "The risk that the sodium level suggests, from Low to Critical.",
    "deviation_from_normal": "How many mEq/L the level lies outside its reference range; 0 inside it.",
    "treatment_urgency": "How soon a clinician should see the customer.",
    "potential_causes": "Common explanations for a sodium level on this side of the range.",
    "monitoring_recommendation": "How often sodium should be measured again.",
    "distance_from_optimal": "How many mEq/L the level lies from the middle of its reference range.",
    "normal_range_percentile": "The level's place in its reference range, from 0 to 100; null outside it.",
    # Lifetime history
    "total_checkups": "How many staged visits the customer has had.",
    "first_checkup_date": "When the customer's earliest staged visit took place.",
    "latest_checkup_date": "When the customer's most recent staged visit took place.",
    "days_as_patient": "Calendar days from the earliest to the most recent visit.",
    "engagement_status": "How long ago the last visit was on the reporting day, from Recent to Never.",
    "avg_bmi": "The mean body mass index over all visits; 0 without any.",
    "avg_bmi_category": "The weight class of the mean body mass index.",
    "has_high_health_risk": "1 if the body mass index was ever rated High, else 0.",
    "has_hypertension_risk": "1 if the stage of the blood pressure was ever rated High or worse, else 0.",
    "has_high_cardiovascular_risk": "1 if a pressure or the pulse was ever rated High or worse, else 0.",
    "has_diabetes_indicators": "1 if a glucose test ever indicated diabetes, else 0.",
    "has_prediabetes_indicators": "1 if a glucose test ever indicated prediabetes, else 0.",
    "has_high_cholesterol_risk": "1 if a lipid panel was ever rated High or worse, else 0.",
    "total_risk_flags": "How many of the six lifetime flags are raised.",
    # Latest state
    "bmi_health_risk": "The risk that the latest body mass index suggests.",
    "cholesterol_cardiovascular_risk": "The risk that the latest lipid panel suggests.",
    "sodium_risk_level": "The risk that the latest sodium level suggests.",
    "bmi_risk_score": "Points from 0 to 2 for the latest body mass index; 0 without one.",
    "bp_risk_score": "Points from 0 to 3 for the latest blood pressure; 0 without one.",
    "glucose_risk_score": "Points from 0 to 3 for the latest glucose test; 0 without one.",
    "cholesterol_risk_score": "Points from 0 to 3 for the latest lipid panel; 0 without one.",
    "sodium_risk_score": "Points from 0 to 3 for the latest sodium test; 0 without one.",
    "composite_risk_score": "The weighted mean of the five scores.",
    "primary_clinical_recommendation": "The first programme of care, in a fixed order, that a finding calls for.",
    "care_priority": "How urgently to see the customer, by the composite score.",
}

# Overrides for columns whose meaning depends on the relation.
_COLUMN_DESCRIPTION_OVERRIDES = {
    (
        "dim_customers",
        "overall_risk_category",
    ): "The risk band of the number of lifetime flags.",
    (
        "clinical_risk_profile",
        "overall_risk_category",
    ): "The risk band of the composite score.",
}


def describe_column(relation: str, column: str) -> str:
    return _COLUMN_DESCRIPTION_OVERRIDES.get(
        (relation, column)
    ) or _COLUMN_DESCRIPTIONS.get(column, "Added by the source; not described yet.")
