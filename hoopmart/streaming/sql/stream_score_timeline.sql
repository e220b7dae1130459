SELECT game_id, htm_pts, vtm_pts, current_period, time_left, event_num FROM scores
