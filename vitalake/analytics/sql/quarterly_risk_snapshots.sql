WITH quarters AS (
    SELECT last_day(DATE '2018-03-01' + to_months(3 * n::INT)) AS quarter_end FROM range(26) AS numbers (n)
), latest AS (
    SELECT DISTINCT ON (customer_id, quarter_end, kind) *
    FROM ${weighted_points}
    JOIN quarters ON checkup_date::DATE <= quarter_end
    ORDER BY checkup_date DESC, id DESC
), scores AS (
    SELECT
        customer_id, quarter_end, max(checkup_date) AS latest_checkup_date,
        sum(part)::DECIMAL(3, 2) AS composite_risk_score
    FROM latest
    GROUP BY ALL
)
SELECT *,
    ['Routine Care', 'Standard Care', 'Priority Care', 'Immediate Care'][round(composite_risk_score)::INT + 1]
        AS care_priority,
    (composite_risk_score - lag(composite_risk_score) OVER (PARTITION BY customer_id ORDER BY quarter_end))
        ::DECIMAL(3, 2) AS score_change
FROM scores
