WITH customer_years AS (
    SELECT
        flag, customer_id, year(checkup_date)::INT AS checkup_year,
        len([age FOR age IN [-1e9, 18, 35, 55, 65] IF age <= year(checkup_date) - year(date_of_birth)]) AS age_band,
        bool_or(is_raised)::INT AS raised
    FROM ${flag_tests}
    WHERE checkup_date IS NOT NULL
    GROUP BY ALL
), weighted AS (
    SELECT *,
        count(*) OVER (PARTITION BY flag, age_band)
            / count(*) OVER (PARTITION BY flag, age_band, checkup_year) AS weight
    FROM customer_years
)
SELECT
    flag, checkup_year, count(*) AS tested_customers, avg(raised) AS crude_share,
    sum(raised * weight) / sum(weight) AS standardized_share
FROM weighted
GROUP BY ALL
