SELECT feed, key_1, key_2, key_3, count(*) AS records, count(DISTINCT seq) AS deliveries
FROM (
    SELECT 'player_index', player_id, '', '', seq FROM roster_cells
    UNION ALL SELECT 'league_games', game_id, team_id, '', seq FROM game_rows
    UNION ALL SELECT 'box_scores', game_id, player_id, '', seq FROM box_entries
    UNION ALL SELECT 'play_by_play', game_id, event_num::VARCHAR, '', seq FROM plays
    UNION ALL SELECT 'shot_chart', game_id, event_id, player_id, seq FROM shot_cells
) AS keyed (feed, key_1, key_2, key_3, seq)
WHERE key_1 || key_2 || key_3 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
