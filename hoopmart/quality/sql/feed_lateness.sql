WITH landings AS (
    SELECT feed, game_id, min(landed_at)::DATE AS landed
    FROM (
        SELECT 'league_games' AS feed, game_id, landed_at FROM league_games
        UNION ALL SELECT 'box_scores', game_id, landed_at FROM box_scores
        UNION ALL SELECT 'play_by_play', game_id, landed_at FROM play_by_play
        UNION ALL SELECT 'shot_chart', request_game_id, landed_at FROM shot_chart
    )
    GROUP BY ALL
),
counted AS (
    SELECT feed, (landed - game_date)::INT AS days_late, count(*) AS games
    FROM landings JOIN game_dates USING (game_id) GROUP BY ALL
)
SELECT *, sum(games) OVER (PARTITION BY feed ORDER BY days_late)
          / sum(games) OVER (PARTITION BY feed) AS share_by_then
FROM counted
