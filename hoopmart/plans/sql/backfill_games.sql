SELECT game_id, team_id, season_games.game_date, wl, min, fgm, fga, fg3m, fg3a, ftm, fta,
       oreb, dreb, ast, stl, blk, pf, plus_minus
FROM season_team_rows JOIN season_games USING (game_id)
