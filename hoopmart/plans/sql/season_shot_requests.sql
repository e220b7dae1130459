SELECT player_id, team_id, game_id
FROM players LEFT JOIN (SELECT * FROM lines SEMI JOIN season_games USING (game_id))
USING (player_id)
