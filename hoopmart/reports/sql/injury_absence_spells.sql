WITH history AS (
    SELECT *, row_number() OVER games - row_number() OVER alike AS spell,
           min(game_date) FILTER (played = 1)
               OVER (games ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_played
    FROM (SELECT *, if(played = 0, not_playing_reason, NULL) AS reason FROM lines)
    JOIN game_dates USING (game_id)
    WINDOW games AS (PARTITION BY player_id ORDER BY game_date, game_id),
           alike AS (PARTITION BY player_id, reason ORDER BY game_date, game_id)
)
SELECT player_id, first(game_id ORDER BY game_date, game_id) AS first_game_id, reason,
       min(game_date) AS first_date, max(game_date) AS last_date, count(*) AS games_missed,
       first(not_playing_description ORDER BY game_date, game_id) AS description,
       min(next_played) AS return_date
FROM history WHERE reason IS NOT NULL
GROUP BY player_id, reason, spell
