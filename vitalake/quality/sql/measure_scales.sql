-- Each measure's plausible range, a typical value, and the mg/dL in one mmol/L.
FROM (VALUES
    ('systolic_pressure', 70, 300, 125, NULL),
    ('diastolic_pressure', 40, 200, 80, NULL),
    ('heart_rate', 30, 250, 72, NULL),
    ('glucose_level', 20, 600, 100, 18.016),
    ('total_cholesterol', 100, 500, 195, 38.67),
    ('ldl_cholesterol', 40, 400, 115, 38.67),
    ('hdl_cholesterol', 20, 150, 53, 38.67),
    ('triglycerides', 30, 2000, 130, 88.57),
    ('sodium_level', 100, 200, 140, NULL)
) scales (measure, low, high, typical, per_mmol)
