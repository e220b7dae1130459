SELECT game_id, current_period, time_left, htm_pts, vtm_pts, load_run FROM loaded_scores
