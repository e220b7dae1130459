SELECT game_id,
       game_id NOT IN (SELECT game_id FROM lines) AS lacks_box_scores,
       game_id NOT IN (SELECT game_id FROM plays WHERE htm_pts IS NOT NULL) AS lacks_scores,
       game_id NOT IN (SELECT game_id FROM shot_cells WHERE game_id IS NOT NULL) AS lacks_shots
FROM season_games
GROUP BY game_id
HAVING lacks_box_scores OR lacks_scores OR lacks_shots
