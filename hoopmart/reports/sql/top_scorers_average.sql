SELECT (row_number() OVER best)::INT AS rank, player_id, full_name, count(*) AS games,
       sum(lines.pts) / count(*) AS avg_points
FROM lines JOIN players USING (player_id)
WHERE lines.pts IS NOT NULL
GROUP BY player_id, full_name
WINDOW best AS (ORDER BY sum(lines.pts) / count(*) DESC, full_name, player_id)
QUALIFY rank <= 20
