SELECT game_id, player_id, team_id
FROM (SELECT game_id FROM season_games ANTI JOIN shot_cells USING (game_id))
LEFT JOIN (lines JOIN players USING (player_id)) USING (game_id)
