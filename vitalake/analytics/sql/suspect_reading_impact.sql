WITH entries AS ${weighted_points}, latest AS (
    SELECT DISTINCT ON (customer_id, kind, screened) *
    FROM (SELECT *, false AS screened FROM entries UNION ALL SELECT *, true FROM entries WHERE NOT flagged)
    ORDER BY checkup_date DESC NULLS LAST, id DESC
), scores AS (
    SELECT
        customer_id,
        (sum(part) FILTER (NOT screened))::DECIMAL(3, 2) AS reported_score,
        (sum(part) FILTER (screened))::DECIMAL(3, 2) AS screened_score,
        ['Routine Care', 'Standard Care', 'Priority Care', 'Immediate Care'] AS priorities
    FROM latest
    GROUP BY customer_id
)
SELECT
    * EXCLUDE (priorities),
    priorities[round(reported_score)::INT + 1] AS reported_priority,
    priorities[round(screened_score)::INT + 1] AS screened_priority
FROM scores
WHERE reported_score != screened_score
