SELECT game_id, player_id, load_run FROM loaded_lines ANTI JOIN excluded_games USING (game_id)
