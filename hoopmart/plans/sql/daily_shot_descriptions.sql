SELECT loc_x, loc_y, shot_distance, shot_type, shot_zone_range, shot_zone_area, shot_zone_basic,
       load_run
FROM loaded_locations
