SELECT game_id,
       count(*) FILTER (table_name = 'team_stats') AS team_stat_rows,
       count(*) FILTER (table_name = 'box_scores') AS box_score_rows,
       count(*) FILTER (table_name = 'injury_report') AS injury_rows,
       count(*) FILTER (table_name = 'game_players') AS bridge_rows,
       count(*) FILTER (table_name = 'score_timeline') AS timeline_rows,
       count(*) FILTER (table_name = 'shot_events') AS shot_rows,
       count(*) FILTER (table_name = 'described') AS described_shots
FROM (
    SELECT table_name, game_id FROM loaded_rows
    UNION ALL
    SELECT 'described', game_id FROM described_shots SEMI JOIN players USING (player_id)
)
SEMI JOIN whole_games USING (game_id)
GROUP BY game_id
