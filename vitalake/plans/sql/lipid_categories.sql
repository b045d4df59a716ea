-- Values have two decimal places, so "below 200" ends at 199.99.
WITH bands (lipid, low, high, label) AS (
    VALUES
        ('total', -10000, 199.99, 'Desirable'), ('total', 200, 239, 'Borderline High'), ('total', 240, 10000, 'High'),
        ('ldl', -10000, 99.99, 'Optimal'), ('ldl', 100, 129, 'Near Optimal'), ('ldl', 130, 159, 'Borderline High'),
        ('ldl', 160, 189, 'High'), ('ldl', 190, 10000, 'Very High'),
        ('hdl', -10000, 39.99, 'Low'), ('hdl', 40, 59, 'Moderate'), ('hdl', 60, 10000, 'High'),
        ('tg', -10000, 149.99, 'Normal'), ('tg', 150, 199, 'Borderline High'), ('tg', 200, 499, 'High'),
        ('tg', 500, 10000, 'Very High')
)
SELECT
    reading_id,
    ifnull((SELECT label FROM bands WHERE lipid = 'total' AND total BETWEEN low AND high), 'Unknown')
        AS total_cholesterol_category,
    ifnull((SELECT label FROM bands WHERE lipid = 'ldl' AND ldl BETWEEN low AND high), 'Unknown')
        AS ldl_cholesterol_category,
    ifnull((SELECT label FROM bands WHERE lipid = 'hdl' AND hdl BETWEEN low AND high), 'Unknown')
        AS hdl_cholesterol_category,
    ifnull((SELECT label FROM bands WHERE lipid = 'tg' AND tg BETWEEN low AND high), 'Unknown')
        AS triglycerides_category,
    CASE WHEN fasting_hours IS NULL THEN 'Unknown Fasting Status'
         WHEN fasting_hours >= 9 THEN 'Adequate Fasting'
         WHEN fasting_hours >= 6 THEN 'Minimal Fasting'
         ELSE 'Insufficient Fasting' END AS fasting_status
FROM ${complete_lipid_panels}
