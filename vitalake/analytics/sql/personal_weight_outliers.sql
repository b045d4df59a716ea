WITH weights AS (
    SELECT *, (weight_kg * 100)::DOUBLE AS w, median(w) OVER (PARTITION BY customer_id) AS middle
    FROM ${customer_checkups}
    QUALIFY count(*) OVER (PARTITION BY customer_id) >= 5
), spreads AS (
    SELECT *, median(abs(w - middle)) OVER (PARTITION BY customer_id) AS spread FROM weights
)
SELECT checkup_id, customer_id, weight_kg, middle / 100 AS median_kg, spread / 100 AS mad_kg
FROM spreads
WHERE abs(w - middle) > greatest(5 * spread, 1000)
