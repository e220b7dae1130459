WITH RECURSIVE entrants AS (
    SELECT DISTINCT game_id, team_id FROM game_rows WHERE team_id IN (SELECT id FROM teams)
),
links AS (
    SELECT DISTINCT a.team_id AS here, b.team_id AS there
    FROM entrants a JOIN entrants b USING (game_id)
),
reached (team_id, other) AS (
    SELECT id, id FROM teams
    UNION
    SELECT team_id, there FROM reached JOIN links ON here = other
)
SELECT team_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY team_id
