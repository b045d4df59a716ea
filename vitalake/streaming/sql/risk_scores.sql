SELECT customer_id, COLUMNS('_score$'), care_priority FROM ${clinical_risk_profile}
