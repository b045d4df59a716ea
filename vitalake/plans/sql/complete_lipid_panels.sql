SELECT *, total_cholesterol AS total, ldl_cholesterol AS ldl, hdl_cholesterol AS hdl, triglycerides AS tg
FROM cholesterol_readings
WHERE total + ldl + hdl + tg IS NOT NULL
