SELECT rule, missing_id, count(*) AS records
FROM (
    SELECT 'stats_team', team_id FROM game_rows ANTI JOIN teams ON id = team_id
    UNION ALL SELECT 'player_team', team_id FROM roster_cells ANTI JOIN teams ON id = team_id
    UNION ALL SELECT 'box_game', game_id FROM box_entries ANTI JOIN game_rows USING (game_id)
    UNION ALL SELECT 'score_game', game_id FROM plays ANTI JOIN game_rows USING (game_id)
    UNION ALL SELECT 'shot_game', game_id FROM shot_cells ANTI JOIN game_rows USING (game_id)
    UNION ALL SELECT 'box_player', player_id
              FROM box_entries ANTI JOIN roster_cells USING (player_id)
    UNION ALL SELECT 'shot_player', player_id
              FROM shot_cells ANTI JOIN roster_cells USING (player_id)
) AS orphans (rule, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
