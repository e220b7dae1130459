SELECT game_id, game_date, home_team_id, visiting_team_id FROM whole_games
