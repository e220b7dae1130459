SELECT game_id, team_id, wl, min, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct,
       oreb, dreb, reb, ast, stl, blk, pf, pts, plus_minus, load_run
FROM loaded_team_rows
