SELECT
    reading_id,
    CASE WHEN n NOT BETWEEN 120 AND 170 THEN 'Immediate Emergency Care'
         WHEN n NOT BETWEEN 125 AND 160 THEN 'Urgent Medical Attention'
         WHEN n < 130 THEN 'Prompt Medical Evaluation'
         WHEN n > 150 THEN 'Medical Evaluation Recommended'
         WHEN abs(n - 140) <= 5 THEN 'Routine Monitoring'
         ELSE 'Medical Review Recommended' END AS treatment_urgency,
    CASE WHEN n < 135 THEN 'Possible causes: Excessive water intake, SIADH, heart failure, kidney disease, medications'
         WHEN n > 145 THEN 'Possible causes: Dehydration, excessive salt intake, diabetes insipidus, kidney disease'
         ELSE 'Normal sodium balance' END AS potential_causes,
    CASE WHEN n NOT BETWEEN 125 AND 160 THEN 'Monitor every 2-4 hours until stable'
         WHEN abs(n - 140) > 10 THEN 'Monitor daily until normalized'
         WHEN abs(n - 140) >= 6 THEN 'Monitor every 2-3 days'
         WHEN abs(n - 140) <= 5 THEN 'Routine monitoring as per schedule'
         ELSE 'Consult healthcare provider for monitoring frequency' END AS monitoring_recommendation
FROM (SELECT reading_id, sodium_level AS n FROM sodium_readings)
WHERE n IS NOT NULL
