SELECT game_id, event_id, player_id, game_date, homeoraway, starter, pts AS player_pts,
       current_period, loc_x, loc_y, shot_made
FROM shots JOIN lines USING (game_id, player_id) JOIN game_dates USING (game_id)
WHERE game_id NOT IN (SELECT game_id FROM excluded_games)
