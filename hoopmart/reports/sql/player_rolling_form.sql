SELECT player_id, game_id, game_date, (row_number() OVER games)::INT AS game_number,
       pts::INT AS pts, (sum(pts) OVER games)::BIGINT AS total_pts,
       avg(pts) OVER (games ROWS 9 PRECEDING) AS avg_last_10,
       (game_date - lag(game_date) OVER games)::INT AS days_since_last
FROM lines JOIN game_dates USING (game_id)
WHERE played = 1 AND pts IS NOT NULL
WINDOW games AS (PARTITION BY player_id ORDER BY game_date, game_id)
