WITH keys AS (
    SELECT game_id, 'game' AS kind, true AS has_player FROM whole_games
    UNION ALL SELECT game_id, 'team', true
              FROM season_team_rows SEMI JOIN whole_games USING (game_id)
    UNION ALL SELECT game_id, 'line', player_id IN (SELECT player_id FROM players) FROM lines
    UNION ALL SELECT game_id, 'score', true FROM scores
    UNION ALL SELECT game_id, 'shot', player_id IN (SELECT player_id FROM players) FROM shots
),
judged AS (
    SELECT game_id, kind, game_id IN (SELECT game_id FROM whole_games) AS game_stored,
           game_id NOT IN (SELECT game_id FROM excluded_games) AS bridged, has_player
    FROM keys
)
SELECT game_id, game_stored,
       count(*) FILTER (kind = 'team') AS team_stat_rows,
       count(*) FILTER (kind = 'line' AND is_stored) AS box_score_rows,
       count(*) FILTER (kind = 'line' AND is_stored) AS injury_rows,
       count(*) FILTER (kind = 'line' AND is_stored AND bridged) AS bridge_rows,
       count(*) FILTER (kind = 'score' AND is_stored) AS timeline_rows,
       count(*) FILTER (kind = 'shot' AND is_stored) AS shot_rows,
       count(*) FILTER (kind = 'line' AND NOT is_stored) AS waiting_lines,
       count(*) FILTER (kind = 'score' AND NOT is_stored) AS waiting_scores,
       count(*) FILTER (kind = 'shot' AND NOT is_stored) AS waiting_shots
FROM (SELECT *, game_stored AND has_player AS is_stored FROM judged)
GROUP BY game_id, game_stored
