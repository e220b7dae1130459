WITH last_scores AS (
    SELECT DISTINCT ON (game_id) game_id, htm_pts, vtm_pts FROM plays
    WHERE htm_pts IS NOT NULL ORDER BY event_num DESC, seq DESC
),
sums AS (SELECT game_id, homeoraway, sum(pts)::BIGINT AS player_pts FROM lines GROUP BY ALL)
SELECT game_id, homeoraway AS side, team_id, pts::INT AS team_pts, player_pts,
       if(homeoraway = 'Home', htm_pts, vtm_pts) AS play_pts,
       CASE WHEN pts IS NULL OR player_pts IS NULL OR play_pts IS NULL THEN 'incomplete'
            WHEN pts = player_pts AND pts = play_pts THEN 'agree' ELSE 'differ' END AS status
FROM sides LEFT JOIN sums USING (game_id, homeoraway) LEFT JOIN last_scores USING (game_id)
