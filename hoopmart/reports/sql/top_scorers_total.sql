SELECT (row_number() OVER (ORDER BY sum(lines.pts) DESC, full_name, player_id))::INT AS rank,
       player_id, full_name, sum(lines.pts)::BIGINT AS total_points
FROM lines JOIN players USING (player_id)
WHERE lines.pts IS NOT NULL
GROUP BY player_id, full_name
QUALIFY rank <= 20
