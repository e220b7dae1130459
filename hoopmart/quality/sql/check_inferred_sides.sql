SELECT game_id, homeoraway, team_id, player_id, inferred_team_id
FROM sides JOIN (
    SELECT DISTINCT ON (game_id, homeoraway)
           game_id, homeoraway, player_id, team_id AS inferred_team_id
    FROM lines JOIN players USING (player_id) ORDER BY player_id
) USING (game_id, homeoraway)
WHERE team_id <> inferred_team_id
