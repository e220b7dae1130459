SELECT game_id, event_id, player_id, full_name, current_period, minutes_remaining,
       seconds_remaining, loc_x, loc_y, shot_made, shot_distance, shot_type, shot_zone_range,
       shot_zone_area, shot_zone_basic
FROM described_shots JOIN players USING (player_id)
