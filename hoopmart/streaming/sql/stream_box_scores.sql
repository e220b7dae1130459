SELECT player_id, count(*) AS listed_games, count(*) FILTER (played = 1) AS played_games,
       coalesce(sum(pts), 0)::BIGINT AS pts, coalesce(sum(reb), 0)::BIGINT AS reb,
       coalesce(sum(assists), 0)::BIGINT AS assists
FROM lines SEMI JOIN players USING (player_id)
GROUP BY player_id
