-- Percentages are rounded half up in whole numbers, where no tie can be lost.
SELECT game_id, player_id,
       ((200 * fgm::INT + fga) // nullif(2 * fga::INT, 0) / 100)::FLOAT AS fg_pct,
       ((200 * fg2m::INT + fg2a) // nullif(2 * fg2a::INT, 0) / 100)::FLOAT AS fg2_pct,
       ((200 * fg3m::INT + fg3a) // nullif(2 * fg3a::INT, 0) / 100)::FLOAT AS fg3_pct,
       ((200 * ftm::INT + fta) // nullif(2 * fta::INT, 0) / 100)::FLOAT AS ft_pct,
       try_cast(oreb::INT + dreb AS SMALLINT) AS reb,
       try_cast(3 * fg3m::INT + 2 * fg2m::INT + ftm AS SMALLINT) AS pts
FROM lines SEMI JOIN whole_games USING (game_id) SEMI JOIN players USING (player_id)
