SELECT measure, reading_id, checkup_id, customer_id, checkup_date, measurement_time, measured_value
FROM ${measured_values}
JOIN ${usable_checkups} USING (checkup_id)
