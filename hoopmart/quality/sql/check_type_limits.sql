WITH texts (feed, field, value, max_length) AS (
    SELECT 'teams', unnest(['full_name', 'abbreviation', 'nickname', 'city', 'state']),
           unnest([full_name, abbreviation, nickname, city, state]), unnest([50, 10, 20, 20, 20])
    FROM teams
    UNION ALL
    SELECT 'player_index',
           unnest(['PLAYER_FIRST_NAME', 'PLAYER_LAST_NAME', 'JERSEY_NUMBER', 'COLLEGE', 'COUNTRY']),
           unnest([player_first_name, player_last_name, jersey_number, college, country]),
           unnest([20, 20, 5, 40, 50])
    FROM roster_cells
    UNION ALL
    SELECT 'shot_chart',
           unnest(['SHOT_TYPE', 'SHOT_ZONE_BASIC', 'SHOT_ZONE_AREA', 'SHOT_ZONE_RANGE']),
           unnest([shot_type, shot_zone_basic, shot_zone_area, shot_zone_range]), 30
    FROM shot_cells
),
numbers (feed, field, value, number) AS (
    SELECT 'player_index',
           unnest(['DRAFT_YEAR', 'DRAFT_ROUND', 'DRAFT_NUMBER', 'PTS', 'REB', 'AST']),
           unnest([c.draft_year, c.draft_round, c.draft_number, c.pts, c.reb, c.ast]),
           unnest([r.draft_year::DOUBLE, r.draft_round, r.draft_number, r.pts, r.reb, r.ast])
    FROM roster_cells c JOIN roster_rows r USING (seq, row_position)
    UNION ALL
    SELECT 'shot_chart', unnest(['PERIOD', 'SHOT_MADE_FLAG', 'LOC_X', 'LOC_Y', 'SHOT_DISTANCE']),
           unnest([c.current_period, c.shot_made, c.loc_x, c.loc_y, c.shot_distance]),
           unnest([r.current_period, r.shot_made, r.loc_x, r.loc_y, r.shot_distance])
    FROM shot_cells c JOIN shot_rows r USING (seq, row_position)
)
SELECT feed, field, value, 'too_long' AS problem, count(*) AS records
FROM texts WHERE length(value) > max_length GROUP BY ALL
UNION ALL
SELECT feed, field, value, 'unreadable', count(*)
FROM numbers WHERE value IS NOT NULL AND number IS NULL GROUP BY ALL
