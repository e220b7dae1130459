WITH fields (feed, field, cells) AS (
    SELECT 'player_index', 'PERSON_ID', list(player_id) FROM roster_cells
    UNION ALL SELECT 'player_index', 'TEAM_ID', list(team_id) FROM roster_cells
    UNION ALL SELECT 'league_games', 'game_id', list(game_id) FROM game_rows
    UNION ALL SELECT 'league_games', 'game_date', list(game_date)
              FROM (SELECT DISTINCT seq, game_date FROM league_games)
    UNION ALL SELECT 'league_games', 'team_id', list(team_id) FROM game_rows
    UNION ALL SELECT 'league_games', 'matchup', list(matchup) FROM game_rows
    UNION ALL SELECT 'box_scores', 'personId', list(player_id) FROM box_entries
    UNION ALL SELECT 'play_by_play', 'period', list(period::VARCHAR) FROM plays
    UNION ALL SELECT 'play_by_play', 'pctimestring', list(pctimestring) FROM plays
    UNION ALL SELECT 'shot_chart', 'GAME_ID', list(game_id) FROM shot_cells
    UNION ALL SELECT 'shot_chart', 'GAME_EVENT_ID', list(event_id) FROM shot_cells
    UNION ALL SELECT 'shot_chart', 'PLAYER_ID', list(player_id) FROM shot_cells
    UNION ALL SELECT 'shot_chart', 'LOC_X', list(loc_x) FROM shot_cells
    UNION ALL SELECT 'shot_chart', 'LOC_Y', list(loc_y) FROM shot_cells
)
SELECT feed, field, coalesce(len(cells), 0) AS records,
       coalesce(len(list_filter(cells, lambda cell: cell IS NULL)), 0) AS "nulls",
       coalesce(len(list_filter(cells, lambda cell: regexp_full_match(cell, ' *'))), 0) AS blanks
FROM fields
