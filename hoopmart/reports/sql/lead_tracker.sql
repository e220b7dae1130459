SELECT game_id, step, current_period, period_end - clock AS elapsed_seconds, htm_pts, vtm_pts, lead
FROM timeline
