SELECT game_id, current_period, htm_pts - lag(htm_pts, 1, 0) OVER game AS home_points,
       vtm_pts - lag(vtm_pts, 1, 0) OVER game AS visitor_points,
       htm_pts AS home_total, vtm_pts AS visitor_total
FROM (SELECT DISTINCT ON (game_id, current_period) * FROM timeline ORDER BY step DESC)
WINDOW game AS (PARTITION BY game_id ORDER BY current_period)
