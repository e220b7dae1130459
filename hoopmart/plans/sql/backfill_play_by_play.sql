SELECT game_id, current_period, time_left, htm_pts, vtm_pts, home_team_id, visiting_team_id
FROM scores LEFT JOIN whole_games USING (game_id)
WHERE game_id IN (SELECT game_id FROM season_games)
