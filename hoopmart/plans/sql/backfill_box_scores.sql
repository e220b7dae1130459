SELECT * EXCLUDE (seq, landed_at, row_position, fg_pct, fg2_pct, fg3_pct, ft_pct, pts, reb)
FROM lines SEMI JOIN season_games USING (game_id) SEMI JOIN players USING (player_id)
