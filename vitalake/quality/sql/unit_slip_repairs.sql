WITH measured AS (
    SELECT *, coalesce(
        avg(measured_value) FILTER (measured_value BETWEEN low AND high AND customer_id IS NOT NULL)
            OVER (PARTITION BY customer_id, measure),
        typical
    ) AS usual_value
    FROM ${measured_values}
    JOIN ${measure_scales} USING (measure)
    LEFT JOIN medical_checkups USING (checkup_id)
), corrected AS (
    SELECT *,
        unnest(['ten_times_too_high', 'ten_times_too_low', 'mmol_per_litre']) AS slip,
        unnest([0.1, 10, per_mmol]::DECIMAL(5, 3)[]) * measured_value AS correction
    FROM measured
    WHERE measured_value NOT BETWEEN low AND high AND measured_value NOT IN (999, 9999)
)
SELECT
    measure, reading_id, customer_id, measured_value, usual_value, slip,
    round(correction, 2)::DECIMAL(12, 2) AS proposed_value,
    lead(proposed_value) OVER nearest_first AS alternative_value
FROM corrected
WHERE correction BETWEEN low AND high
    AND abs(round(correction, 2)::DOUBLE - usual_value) < abs(measured_value::DOUBLE - usual_value)
WINDOW nearest_first AS (PARTITION BY measure, reading_id ORDER BY abs(proposed_value::DOUBLE - usual_value), slip)
QUALIFY row_number() OVER nearest_first = 1
