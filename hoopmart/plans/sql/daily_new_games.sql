SELECT game_id, game_date, home_team_id, visiting_team_id, game_run AS load_run FROM loaded_games
