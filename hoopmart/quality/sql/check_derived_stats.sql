WITH figures AS (
    SELECT 'player' AS level, player_id AS subject_id, 3 * fg3m::INT + 2 * fg2m::INT + ftm points, *
    FROM lines
    UNION ALL BY NAME
    SELECT 'team' AS level, team_id AS subject_id, 2 * fgm::INT + fg3m + ftm AS points, *
    FROM team_rows
)
SELECT * FROM (
    SELECT level, game_id, subject_id, unnest(['pts', 'reb', 'fgm', 'fg3m', 'ftm']) AS rule,
           unnest([pts::INT, reb, fgm, fg3m, ftm]) AS delivered,
           unnest([points, oreb::INT + dreb, fga, fg3a, fta]) AS expected
    FROM figures
)
WHERE if(rule IN ('pts', 'reb'), delivered <> expected, delivered > expected)
