SELECT game_id, player_id, not_playing_reason, not_playing_description, load_run FROM loaded_lines
