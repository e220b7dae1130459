WITH listed AS (
    SELECT DISTINCT ON (player_id, seq) player_id, seq, landed_at, teams.id AS team_id
    FROM roster_rows LEFT JOIN teams ON teams.id = roster_rows.team_id
    WHERE player_id IS NOT NULL ORDER BY row_position
),
openings AS (
    SELECT *, row_number() OVER player AS listing, count(*) OVER (PARTITION BY player_id) AS total
    FROM listed
    WINDOW player AS (PARTITION BY player_id ORDER BY seq)
    QUALIFY listing = 1 OR team_id IS DISTINCT FROM lag(team_id) OVER player
)
SELECT player_id, (row_number() OVER player)::INT AS stint, team_id, landed_at AS valid_from,
       lead(landed_at) OVER player AS valid_to,
       lead(listing, 1, total + 1) OVER player - listing AS listings
FROM openings
WINDOW player AS (PARTITION BY player_id ORDER BY seq)
