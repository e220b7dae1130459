SELECT game_id, arg_min(game_date, seq) AS game_date,
       arg_min(team_id, seq) FILTER (contains(matchup, 'vs.')) AS home_team_id,
       arg_min(team_id, seq) FILTER (contains(matchup, '@')) AS visiting_team_id,
       first(pts ORDER BY seq) FILTER (contains(matchup, 'vs.')) AS home_pts,
       first(pts ORDER BY seq) FILTER (contains(matchup, '@')) AS visiting_pts
FROM season_rows SEMI JOIN whole_games USING (game_id)
WHERE contains(matchup, 'vs.') OR contains(matchup, '@')
GROUP BY game_id
