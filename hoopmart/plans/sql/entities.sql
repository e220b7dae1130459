-- Players, games, lines, scores and shots, each as first delivered.
listings AS (
    SELECT * FROM roster_rows WHERE player_id IS NOT NULL AND team_id IN (SELECT id FROM teams)
),
players AS (
    SELECT DISTINCT ON (player_id) *, concat_ws(' ', player_first_name, player_last_name) full_name
    FROM listings ORDER BY seq, row_position
),
season_rows AS (
    SELECT * FROM game_rows
    WHERE game_id IS NOT NULL AND team_id IS NOT NULL
      AND team_abbreviation IN (SELECT abbreviation FROM teams)
      AND game_date BETWEEN DATE '2024-10-22' AND DATE '2025-05-31'
),
season_games AS (
    SELECT game_id, arg_min(game_date, seq) AS game_date,
           arg_min(team_id, seq) FILTER (contains(matchup, 'vs.')) AS home_team_id,
           arg_min(team_id, seq) FILTER (contains(matchup, '@')) AS visiting_team_id
    FROM season_rows GROUP BY game_id
),
whole_games AS (
    SELECT * FROM season_games WHERE home_team_id IS NOT NULL AND visiting_team_id IS NOT NULL
),
season_team_rows AS (SELECT DISTINCT ON (game_id, team_id) * FROM season_rows ORDER BY seq),
team_rows AS (
    SELECT DISTINCT ON (game_id, team_id) * FROM game_rows
    WHERE game_id IS NOT NULL AND team_id IS NOT NULL ORDER BY seq
),
sides AS (
    SELECT * FROM (
        SELECT DISTINCT ON (game_id, homeoraway) *
        FROM game_rows JOIN (VALUES ('Home', 'vs.'), ('Away', '@')) AS marks (homeoraway, mark)
          ON contains(matchup, mark)
        WHERE game_id IS NOT NULL AND team_id IS NOT NULL ORDER BY seq
    )
    QUALIFY count(*) OVER (PARTITION BY game_id) = 2
),
game_dates AS (
    SELECT game_id, min(game_date) AS game_date FROM game_rows
    WHERE game_id IS NOT NULL AND game_date IS NOT NULL GROUP BY game_id
),
lines AS (
    SELECT DISTINCT ON (game_id, player_id) * FROM box_entries
    WHERE player_id IS NOT NULL ORDER BY seq, row_position
),
timed_scores AS (
    SELECT * FROM plays WHERE htm_pts IS NOT NULL AND period IS NOT NULL AND time_left IS NOT NULL
),
scores AS (
    SELECT DISTINCT ON (game_id, htm_pts, vtm_pts) * FROM timed_scores ORDER BY event_num, seq
),
timeline AS (
    SELECT *, (row_number() OVER game)::INT AS step, htm_pts - vtm_pts AS lead,
           htm_pts - lag(htm_pts, 1, 0) OVER game AS home_change,
           vtm_pts - lag(vtm_pts, 1, 0) OVER game AS visitor_change
    FROM (
        SELECT *, 720 * least(period::INT, 4) + 300 * greatest(period::INT - 4, 0) AS period_end,
               split_part(time_left, ':', 1)::INT * 60 + split_part(time_left, ':', 2)::INT AS clock
        FROM scores WHERE regexp_full_match(time_left, '[0-9]{1,2}:[0-5][0-9]')
    )
    WINDOW game AS (PARTITION BY game_id ORDER BY period, clock DESC, htm_pts + vtm_pts, htm_pts)
),
keyed_shot_rows AS (
    SELECT * FROM shot_rows
    WHERE game_id IS NOT NULL AND event_id IS NOT NULL AND player_id IS NOT NULL
),
shots AS (
    SELECT DISTINCT ON (game_id, event_id, player_id) * FROM keyed_shot_rows
    ORDER BY seq, row_position
),
located_rows AS (SELECT * FROM shot_rows WHERE loc_x IS NOT NULL AND loc_y IS NOT NULL),
locations AS (
    SELECT DISTINCT ON (loc_x, loc_y)
           loc_x, loc_y, shot_distance, shot_type, shot_zone_range, shot_zone_area, shot_zone_basic
    FROM located_rows ORDER BY seq, row_position
),
described_shots AS (
    SELECT game_id, event_id, player_id, current_period, minutes_remaining, seconds_remaining,
           shot_attempted, shot_made, locations.*
    FROM shots JOIN locations USING (loc_x, loc_y)
),

-- The star after two daily runs. A row is first offered by the later of two runs: the one that
-- sees it land and the one that stores its game.
loaded_games AS (
    SELECT DISTINCT ON (game_id) * FROM (
        SELECT game_id, arg_min(game_date, seq) AS game_date,
               arg_min(team_id, seq) FILTER (contains(matchup, 'vs.')) AS home_team_id,
               arg_min(team_id, seq) FILTER (contains(matchup, '@')) AS visiting_team_id,
               1 AS game_run
        FROM season_rows WHERE landed_at < '2025-02-01' GROUP BY game_id
        UNION ALL
        SELECT *, 2 FROM season_games
    )
    WHERE home_team_id IS NOT NULL AND visiting_team_id IS NOT NULL ORDER BY game_run
),
loaded_team_rows AS (
    SELECT DISTINCT ON (game_id, team_id)
           season_rows.*, if(landed_at < '2025-02-01', game_run, 2) AS load_run
    FROM season_rows JOIN loaded_games USING (game_id) ORDER BY load_run, seq
),
loaded_lines AS (
    SELECT DISTINCT ON (game_id, player_id)
           box_entries.*, if(landed_at < '2025-02-01', game_run, 2) AS load_run
    FROM box_entries JOIN loaded_games USING (game_id) SEMI JOIN players USING (player_id)
    ORDER BY load_run, seq, row_position
),
loaded_scores AS (
    SELECT DISTINCT ON (game_id, htm_pts, vtm_pts)
           timed_scores.*, if(landed_at < '2025-02-01', game_run, 2) AS load_run
    FROM timed_scores JOIN loaded_games USING (game_id) ORDER BY load_run, event_num, seq
),
loaded_shots AS (
    SELECT DISTINCT ON (game_id, event_id, player_id)
           keyed_shot_rows.*, if(landed_at < '2025-02-01', game_run, 2) AS load_run
    FROM keyed_shot_rows JOIN loaded_games USING (game_id) SEMI JOIN players USING (player_id)
    ORDER BY load_run, seq, row_position
),
loaded_locations AS (
    SELECT DISTINCT ON (loc_x, loc_y)
           located_rows.*, if(landed_at < '2025-02-01', game_run, 2) AS load_run
    FROM located_rows JOIN loaded_games USING (game_id) ORDER BY load_run, seq, row_position
),
loaded_rows AS (
    SELECT 'games' AS table_name, game_id, game_run AS load_run FROM loaded_games
    UNION ALL SELECT 'team_stats', game_id, load_run FROM loaded_team_rows
    UNION ALL SELECT 'box_scores', game_id, load_run FROM loaded_lines
    UNION ALL SELECT 'injury_report', game_id, load_run FROM loaded_lines
    UNION ALL SELECT 'game_players', game_id, load_run
              FROM loaded_lines ANTI JOIN excluded_games USING (game_id)
    UNION ALL SELECT 'score_timeline', game_id, load_run FROM loaded_scores
    UNION ALL SELECT 'shot_events', game_id, load_run FROM loaded_shots
    UNION ALL SELECT 'shot_descriptions', NULL, load_run FROM loaded_locations
),
loaded_tables AS (
    SELECT unnest(['games', 'team_stats', 'box_scores', 'injury_report', 'game_players',
                   'score_timeline', 'shot_events', 'shot_descriptions']) AS table_name
)
