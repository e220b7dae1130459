SELECT game_id, htm_pts, vtm_pts, current_period, time_left, home_change, visitor_change,
       CASE WHEN home_change < 0 OR visitor_change < 0 THEN 'decrease'
            WHEN home_change > 0 AND visitor_change > 0 THEN 'both_scored'
            WHEN home_change > 3 OR visitor_change > 3 THEN 'jump' END AS problem
FROM timeline WHERE problem IS NOT NULL
