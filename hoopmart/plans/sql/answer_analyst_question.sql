SELECT player_id, players.full_name, teams.full_name AS team_name, count(*) AS games,
       sum(lines.pts)::BIGINT AS total_points,
       avg(lines.pts) FILTER (homeoraway = 'Home') AS home_average,
       avg(lines.pts) FILTER (homeoraway = 'Away') AS away_average
FROM lines JOIN whole_games USING (game_id) JOIN players USING (player_id)
JOIN teams ON teams.id = team_id
WHERE played = 1
GROUP BY ALL
