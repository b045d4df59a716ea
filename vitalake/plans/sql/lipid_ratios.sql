SELECT
    reading_id,
    (round(total_ratio * 100) / 100)::DECIMAL(5, 2) AS total_hdl_ratio,
    (round(ldl_ratio * 100) / 100)::DECIMAL(5, 2) AS ldl_hdl_ratio,
    CASE WHEN hdl <= 0 THEN 'Unknown'
         WHEN total_ratio < 3.5 THEN 'Low Risk'
         WHEN total_ratio <= 5 THEN 'Moderate Risk'
         ELSE 'High Risk' END AS ratio_risk_category
FROM (
    SELECT *, if(hdl > 0, hdl::DOUBLE, NULL) AS divisor, total / divisor AS total_ratio, ldl / divisor AS ldl_ratio
    FROM ${complete_lipid_panels}
)
