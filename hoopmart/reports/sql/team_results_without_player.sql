SELECT team_id, player_id,
       count(*) FILTER (played = 1) AS games_with,
       count(*) FILTER (played = 1 AND wl = 'W') AS wins_with,
       count(*) FILTER (played = 0) AS games_without,
       count(*) FILTER (played = 0 AND wl = 'W') AS wins_without,
       wins_with / nullif(games_with, 0) - wins_without / nullif(games_without, 0) AS win_pct_gap
FROM lines JOIN sides USING (game_id, homeoraway)
WHERE wl IN ('W', 'L')
GROUP BY team_id, player_id
HAVING games_with > 0 AND games_without > 0
