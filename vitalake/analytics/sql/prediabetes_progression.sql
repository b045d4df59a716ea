WITH courses AS (
    SELECT
        min(day) FILTER (indicates_prediabetes) AS entered, min(day) FILTER (indicates_diabetes) AS onset,
        ifnull(onset, max(day)) - entered AS duration
    FROM ${stg_blood_sugar_readings}
    JOIN ${dated_checkups} USING (checkup_id)
    GROUP BY customer_id
    HAVING entered < ifnull(onset, 'infinity')
), endings AS (
    SELECT
        duration::INT AS days_since_entry,
        (SELECT count(*) FROM courses longer WHERE longer.duration >= courses.duration) AS at_risk,
        count(onset) AS progressed, count(*) - count(onset) AS censored
    FROM courses
    GROUP BY duration
)
SELECT *, product(1 - progressed / at_risk) OVER (ORDER BY days_since_entry) AS survival FROM endings
