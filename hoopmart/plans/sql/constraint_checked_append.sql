WITH judged AS (
    SELECT seq, row_position, c.player_id,
           CASE WHEN c.player_id IS NULL THEN 'null_key'
                WHEN c.team_id IS NULL THEN 'null_team'
                WHEN c.team_id NOT IN (SELECT id FROM teams) THEN 'unknown_team'
                WHEN length(c.player_first_name) > 20 OR length(c.player_last_name) > 20
                  OR length(c.jersey_number) > 5 OR length(c.college) > 40
                  OR length(c.country) > 50 THEN 'too_long'
                WHEN list_count([c.draft_year, c.draft_round, c.draft_number, c.pts, c.reb, c.ast])
                   > list_count([r.draft_year, r.draft_round, r.draft_number])
                   + list_count([r.pts, r.reb, r.ast]) THEN 'bad_number' END AS broken
    FROM roster_cells c JOIN roster_rows r USING (seq, row_position)
)
SELECT seq, row_position, player_id,
       coalesce(broken, if(row_number() OVER alike = 1, 'appended', 'duplicate_key')) AS verdict
FROM judged
WINDOW alike AS (PARTITION BY player_id, broken ORDER BY seq, row_position)
