SELECT nullif(game_id, '') AS game_id, nullif(event_id, '') AS event_id,
       nullif(player_id, '') AS player_id, current_period, minutes_remaining, seconds_remaining,
       loc_x, loc_y, shot_attempted, shot_made, shot_distance, nullif(shot_type, '') AS shot_type,
       nullif(shot_zone_range, '') AS shot_zone_range, nullif(shot_zone_area, '') AS shot_zone_area,
       nullif(shot_zone_basic, '') AS shot_zone_basic
FROM shots
