SELECT *, shots / sum(shots) OVER (PARTITION BY game_id, player_id) AS share
FROM (
    SELECT game_id, player_id, floor(loc_x / 50)::INT AS cell_x, floor(loc_y / 50)::INT AS cell_y,
           count(*) AS shots, count(*) FILTER (shot_made = 1) AS made
    FROM shots WHERE loc_x BETWEEN -250 AND 250 AND loc_y BETWEEN -47 AND 422 GROUP BY ALL
)
