-- Percentages are rounded half up in whole numbers, where no tie can be lost.
SELECT game_id, team_id, wl, min,
       fgm, fga,
       ((200 * fgm::INT + fga) // nullif(2 * fga::INT, 0) / 100)::FLOAT AS fg_pct,
       fg3m, fg3a,
       ((200 * fg3m::INT + fg3a) // nullif(2 * fg3a::INT, 0) / 100)::FLOAT AS fg3_pct,
       ftm, fta,
       ((200 * ftm::INT + fta) // nullif(2 * fta::INT, 0) / 100)::FLOAT AS ft_pct,
       oreb, dreb, try_cast(oreb::INT + dreb AS SMALLINT) AS reb, ast, stl, blk, pf,
       try_cast(2 * fgm::INT + fg3m + ftm AS SMALLINT) AS pts,
       fgm::INT + fg3m + ftm AS pts_as_written, plus_minus
FROM season_team_rows SEMI JOIN whole_games USING (game_id)
