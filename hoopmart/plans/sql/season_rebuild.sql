WITH season_lines AS (
    SELECT * FROM lines SEMI JOIN season_games USING (game_id) SEMI JOIN players USING (player_id)
),
counted (layer, table_names, row_count) AS (
    SELECT 'normalised', ['teams', 'team_city', 'team_state'], count(*) FROM teams
    UNION ALL SELECT 'normalised', ['players'], count(*) FROM players
    UNION ALL SELECT 'normalised', ['games'], count(*) FROM season_games
    UNION ALL SELECT 'normalised', ['home_visiting'], count(*) FROM whole_games
    UNION ALL SELECT 'normalised', ['team_stats'], count(*) FROM season_team_rows
    UNION ALL SELECT 'normalised', ['box_scores', 'injury_report'], count(*) FROM season_lines
    UNION ALL SELECT 'normalised', ['score_timeline'], count(*)
              FROM scores SEMI JOIN season_games USING (game_id)
    UNION ALL SELECT 'normalised', ['shot_events'], count(*)
              FROM shots SEMI JOIN season_games USING (game_id) SEMI JOIN players USING (player_id)
    UNION ALL SELECT 'normalised', ['shot_distance', 'shot_type', 'shot_zone_range',
                                    'shot_zone_area', 'shot_zone_basic'],
                     count(DISTINCT (loc_x, loc_y))
              FROM located_rows SEMI JOIN season_games USING (game_id)
    UNION ALL SELECT 'star', ['teams'], count(*) FROM teams
    UNION ALL SELECT 'star', ['players'], count(*) FROM players
    UNION ALL SELECT 'star', [table_name], count(load_run)
              FROM loaded_tables LEFT JOIN loaded_rows USING (table_name)
              WHERE table_name <> 'shot_descriptions' GROUP BY table_name
    UNION ALL SELECT 'star', ['shot_descriptions'], count(DISTINCT (loc_x, loc_y))
              FROM located_rows SEMI JOIN season_games USING (game_id)
)
SELECT layer, unnest(table_names) AS table_name, row_count FROM counted
