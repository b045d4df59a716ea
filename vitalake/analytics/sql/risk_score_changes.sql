SELECT
    customer_id, earlier.composite_risk_score AS previous_score, later.composite_risk_score,
    earlier.care_priority AS previous_priority, later.care_priority,
    concat_ws(',',
        if(later.bmi_risk_score != coalesce(earlier.bmi_risk_score, 0), 'bmi_risk_score', NULL),
        if(later.bp_risk_score != coalesce(earlier.bp_risk_score, 0), 'bp_risk_score', NULL),
        if(later.glucose_risk_score != coalesce(earlier.glucose_risk_score, 0), 'glucose_risk_score', NULL),
        if(later.cholesterol_risk_score != coalesce(earlier.cholesterol_risk_score, 0), 'cholesterol_risk_score', NULL),
        if(later.sodium_risk_score != coalesce(earlier.sodium_risk_score, 0), 'sodium_risk_score', NULL)
    ) AS changed_scores
FROM ${risk_profile_after_batches} later
LEFT JOIN ${clinical_risk_profile} earlier USING (customer_id)
WHERE changed_scores != ''
