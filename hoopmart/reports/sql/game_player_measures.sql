SELECT *, (rank() OVER (PARTITION BY game_id, measure ORDER BY value DESC))::INT AS game_rank
FROM (
    SELECT game_id, player_id, unnest(['points', 'assists', 'rebounds', 'blocks']) AS measure,
           full_name, unnest([lines.pts::INT, assists, lines.reb, blocks]) AS value
    FROM lines JOIN players USING (player_id) WHERE played = 1
)
WHERE value IS NOT NULL
