WITH scorers AS (
    SELECT *, CASE WHEN home_change > 0 AND visitor_change = 0 THEN 'Home'
                   WHEN visitor_change > 0 AND home_change = 0 THEN 'Away' END AS side
    FROM timeline
)
SELECT game_id, min(step) AS first_step, max(step) AS last_step, side,
       sum(home_change + visitor_change)::INT AS points, arg_min(period, step) AS start_period
FROM (
    SELECT *, step - row_number() OVER (PARTITION BY game_id, side ORDER BY step) AS run
    FROM scorers WHERE side IS NOT NULL
)
GROUP BY game_id, side, run
HAVING points >= 8
