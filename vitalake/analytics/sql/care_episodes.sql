WITH RECURSIVE visits AS ${dated_checkups}, episodes (customer_id, episode_no, first_day) AS (
    SELECT customer_id, 1, min(day) FROM visits GROUP BY customer_id
    UNION ALL
    SELECT customer_id, episode_no + 1, min(day)
    FROM episodes JOIN visits USING (customer_id)
    WHERE day > first_day + 30
    GROUP BY customer_id, episode_no
)
SELECT
    customer_id, episode_no, first(checkup_id ORDER BY checkup_date, checkup_id) AS opening_checkup_id,
    first_day, max(day) AS last_day, count(*) AS checkup_count
FROM episodes JOIN visits USING (customer_id)
WHERE day BETWEEN first_day AND first_day + 30
GROUP BY ALL
