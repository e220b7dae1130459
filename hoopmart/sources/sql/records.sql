-- The feeds as flat records, each delivery once. The _cells are text; the _rows are typed.
roster_cells AS (
    SELECT seq, landed_at, row_position::INT AS row_position,
           cells[list_position(headers, 'PERSON_ID')] AS player_id,
           cells[list_position(headers, 'TEAM_ID')] AS team_id,
           cells[list_position(headers, 'PLAYER_LAST_NAME')] AS player_last_name,
           cells[list_position(headers, 'PLAYER_FIRST_NAME')] AS player_first_name,
           cells[list_position(headers, 'JERSEY_NUMBER')] AS jersey_number,
           cells[list_position(headers, 'POSITION')] AS position,
           cells[list_position(headers, 'HEIGHT')] AS player_height,
           cells[list_position(headers, 'WEIGHT')] AS player_weight,
           cells[list_position(headers, 'COLLEGE')] AS college,
           cells[list_position(headers, 'COUNTRY')] AS country,
           cells[list_position(headers, 'DRAFT_YEAR')] AS draft_year,
           cells[list_position(headers, 'DRAFT_ROUND')] AS draft_round,
           cells[list_position(headers, 'DRAFT_NUMBER')] AS draft_number,
           cells[list_position(headers, 'PTS')] AS pts,
           cells[list_position(headers, 'REB')] AS reb,
           cells[list_position(headers, 'AST')] AS ast
    FROM (
        SELECT seq, landed_at, result_sets[1].headers AS headers,
               unnest(result_sets[1].rowSet) AS cells,
               generate_subscripts(result_sets[1].rowSet, 1) AS row_position
        FROM (SELECT DISTINCT ON (seq) * FROM player_index)
        WHERE result_sets[1].headers IS NOT NULL
    )
),
roster_rows AS (
    SELECT * EXCLUDE (draft_year, draft_round, draft_number, pts, reb, ast),
           try_cast(regexp_extract(COLUMNS(['draft_year', 'draft_round', 'draft_number']),
               '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS SMALLINT),
           try_cast(regexp_extract(COLUMNS(['pts', 'reb', 'ast']),
               '^[[:space:]]*([+-]?[0-9]+(\.[0-9]+)?)[[:space:]]*$', 1) AS DECIMAL(5, 3))
    FROM roster_cells
),
shot_cells AS (
    SELECT seq, landed_at, row_position,
           cells[list_position(headers, 'GAME_ID')] AS game_id,
           cells[list_position(headers, 'GAME_EVENT_ID')] AS event_id,
           cells[list_position(headers, 'PLAYER_ID')] AS player_id,
           cells[list_position(headers, 'PERIOD')] AS current_period,
           cells[list_position(headers, 'MINUTES_REMAINING')] AS minutes_remaining,
           cells[list_position(headers, 'SECONDS_REMAINING')] AS seconds_remaining,
           cells[list_position(headers, 'LOC_X')] AS loc_x,
           cells[list_position(headers, 'LOC_Y')] AS loc_y,
           cells[list_position(headers, 'SHOT_ATTEMPTED_FLAG')] AS shot_attempted,
           cells[list_position(headers, 'SHOT_MADE_FLAG')] AS shot_made,
           cells[list_position(headers, 'SHOT_DISTANCE')] AS shot_distance,
           cells[list_position(headers, 'SHOT_TYPE')] AS shot_type,
           cells[list_position(headers, 'SHOT_ZONE_RANGE')] AS shot_zone_range,
           cells[list_position(headers, 'SHOT_ZONE_AREA')] AS shot_zone_area,
           cells[list_position(headers, 'SHOT_ZONE_BASIC')] AS shot_zone_basic
    FROM (
        SELECT seq, landed_at, headers, unnest(data) AS cells,
               generate_subscripts(data, 1) AS row_position
        FROM (SELECT DISTINCT ON (seq) * FROM shot_chart)
        WHERE headers IS NOT NULL
    )
),
shot_rows AS (
    SELECT seq, landed_at, row_position, game_id, event_id, player_id,
           try_cast(regexp_extract(COLUMNS(['current_period', 'shot_attempted', 'shot_made']),
               '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS SMALLINT),
           try_cast(regexp_extract(COLUMNS('_remaining$|^loc_|_distance$'),
               '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT),
           shot_type, shot_zone_range, shot_zone_area, shot_zone_basic
    FROM shot_cells
),
box_entries AS (
    SELECT seq, landed_at, row_position, game_id, entry.personId AS player_id,
           entry.starter AS starter, entry.played AS played,
           s.assists AS assists, s.blocks AS blocks, s.blocksReceived AS blocks_received,
           s.fieldGoalsMade AS fgm, s.fieldGoalsAttempted AS fga, s.fieldGoalsPercentage AS fg_pct,
           s.foulsOffensive AS fouls_offensive, s.foulsDrawn AS fouls_drawn,
           s.foulsPersonal AS fouls_personal, s.foulsTechnical AS fouls_technical,
           s.freeThrowsMade AS ftm, s.freeThrowsAttempted AS fta, s.freeThrowsPercentage AS ft_pct,
           s.minutes AS minutes_played, s.plusMinusPoints AS plus_minus,
           s.pointsFastBreak AS points_fast_break, s.pointsInThePaint AS points_in_paint,
           s.pointsSecondChance AS points_second_chance, s.points AS pts,
           s.reboundsOffensive AS oreb, s.reboundsDefensive AS dreb, s.reboundsTotal AS reb,
           s.steals AS stl, s.threePointersMade AS fg3m, s.threePointersAttempted AS fg3a,
           s.threePointersPercentage AS fg3_pct, s.turnovers AS turnovers,
           s.twoPointersMade AS fg2m, s.twoPointersAttempted AS fg2a,
           s.twoPointersPercentage AS fg2_pct,
           CASE WHEN row_position <= home_entries THEN 'Home' ELSE 'Away' END AS homeoraway,
           entry.notPlayingReason AS not_playing_reason,
           entry.notPlayingDescription AS not_playing_description
    FROM (
        SELECT *, entry.statistics AS s
        FROM (
            SELECT seq, landed_at, game_id, len(home_team.players) AS home_entries,
                   unnest(entries) AS entry, generate_subscripts(entries, 1) AS row_position
            FROM (
                SELECT DISTINCT ON (seq) *,
                       list_concat(home_team.players, away_team.players) AS entries
                FROM box_scores
            )
        )
    )
),
game_rows AS (
    SELECT DISTINCT ON (seq) * REPLACE (
        try_cast(regexp_extract(game_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS game_date)
    FROM league_games
),
plays AS (
    SELECT DISTINCT ON (seq) *, period AS current_period, pctimestring AS time_left,
           try_cast(regexp_extract(score, '^ *[0-9]{1,4} *- *([0-9]{1,4}) *$', 1) AS INT) htm_pts,
           try_cast(regexp_extract(score, '^ *([0-9]{1,4}) *- *[0-9]{1,4} *$', 1) AS INT) vtm_pts
    FROM play_by_play
),
polls AS (
    SELECT DISTINCT ON (seq) seq, game_id, body,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS answer,
           CASE WHEN json_type(answer, '$.period') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(answer ->> '$.period' AS INT) END AS period,
           json_extract(answer, '$.homeTeam.players[*]') AS home,
           json_extract(answer, '$.awayTeam.players[*]') AS away
    FROM live_box_polls
),
poll_entries AS (
    SELECT seq, at_home, entry ->> '$.personId' AS player_id,
           CASE WHEN json_type(entry, '$.statistics.points') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(entry ->> '$.statistics.points' AS BIGINT) END AS pts
    FROM (
        SELECT seq, true AS at_home, unnest(home) AS entry FROM polls
        UNION ALL
        SELECT seq, false, unnest(away) FROM polls
    )
)
