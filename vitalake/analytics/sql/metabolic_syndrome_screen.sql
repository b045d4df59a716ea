WITH possible AS (
    SELECT
        customer_id, gender, glucose_measurement_type AS test,
        CASE WHEN bmi BETWEEN 10 AND 80 THEN bmi END AS body_mass,
        CASE WHEN triglycerides BETWEEN 30 AND 2000 THEN triglycerides END AS fats,
        CASE WHEN hdl_cholesterol BETWEEN 10 AND 150 THEN hdl_cholesterol END AS hdl,
        CASE WHEN systolic_pressure BETWEEN 60 AND 300 THEN systolic_pressure END AS systolic,
        CASE WHEN diastolic_pressure BETWEEN 30 AND 200 THEN diastolic_pressure END AS diastolic,
        CASE WHEN glucose_level BETWEEN 20 AND 600 THEN glucose_level END AS glucose
    FROM ${latest_measurements}
    JOIN customers USING (customer_id)
), judged AS (
    SELECT
        customer_id,
        body_mass >= 30 AS is_obese,
        fats >= 150 AS has_raised_triglycerides,
        CASE WHEN gender = 'Female' THEN hdl < 50
             WHEN gender = 'Male' THEN hdl < 40
             WHEN hdl < 40 THEN true
             WHEN hdl >= 50 THEN false END AS has_low_hdl,
        NOT (systolic < 130 AND diastolic < 85) AS has_raised_pressure,
        CASE WHEN test = 'fasting' THEN glucose >= 100
             WHEN test IN ('random', 'post_meal', 'oral_glucose_tolerance') THEN glucose >= 140
             WHEN glucose >= 140 THEN true
             WHEN glucose < 100 THEN false END AS has_raised_glucose,
        [is_obese, has_raised_triglycerides, has_low_hdl, has_raised_pressure, has_raised_glucose] AS criteria
    FROM possible
)
SELECT
    * EXCLUDE (criteria),
    len([met FOR met IN criteria IF met])::INT AS criteria_met,
    len([met FOR met IN criteria IF met IS NULL])::INT AS criteria_unknown,
    CASE WHEN criteria_met >= 3 THEN 'present'
         WHEN len([met FOR met IN criteria IF NOT met]) >= 3 THEN 'absent'
         ELSE 'undetermined' END AS verdict
FROM judged
