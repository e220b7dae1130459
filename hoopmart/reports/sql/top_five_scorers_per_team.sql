WITH totals AS (
    SELECT team_id, player_id, full_name, sum(lines.pts)::BIGINT AS total_points
    FROM lines JOIN players USING (player_id) WHERE lines.pts IS NOT NULL GROUP BY ALL
)
SELECT team_id, teams.full_name AS team_name,
       (row_number() OVER (team ORDER BY total_points DESC, player_id))::INT AS rank,
       player_id, totals.full_name, total_points,
       total_points / nullif(sum(total_points) OVER team, 0) AS share
FROM totals JOIN teams ON id = team_id
WINDOW team AS (PARTITION BY team_id)
QUALIFY rank <= 5
