SELECT game_id,
       min(player_id) FILTER (homeoraway = 'Home') AS home_player_id,
       arg_min(team_id, player_id) FILTER (homeoraway = 'Home') AS home_team_id,
       min(player_id) FILTER (homeoraway = 'Away') AS visiting_player_id,
       arg_min(team_id, player_id) FILTER (homeoraway = 'Away') AS visiting_team_id
FROM lines JOIN players USING (player_id)
GROUP BY game_id
