SELECT s.game_id, s.event_id, s.player_id, s.current_period, s.minutes_remaining,
       s.seconds_remaining, loc_x, loc_y, s.shot_attempted, s.shot_made,
       d.shot_distance, d.shot_type, d.shot_zone_range, d.shot_zone_area, d.shot_zone_basic
FROM (
    SELECT * FROM shots SEMI JOIN season_games USING (game_id) SEMI JOIN players USING (player_id)
) s
LEFT JOIN (
    SELECT DISTINCT ON (loc_x, loc_y) * FROM located_rows SEMI JOIN season_games USING (game_id)
    ORDER BY seq, row_position
) d USING (loc_x, loc_y)
