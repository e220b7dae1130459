SELECT game_id, event_id, player_id, current_period, minutes_remaining, seconds_remaining,
       loc_x, loc_y, shot_attempted, shot_made, load_run
FROM loaded_shots
