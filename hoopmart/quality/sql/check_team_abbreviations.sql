SELECT team_id, team_abbreviation AS feed_abbreviation, abbreviation AS listed_abbreviation,
       team_abbreviation NOT IN (SELECT abbreviation FROM teams) AS filtered_out,
       count(*) AS feed_rows, min(game_date) AS first_date, max(game_date) AS last_date
FROM game_rows LEFT JOIN teams ON id = team_id
WHERE team_id IS NOT NULL AND team_abbreviation IS NOT NULL
  AND team_abbreviation IS DISTINCT FROM abbreviation
GROUP BY team_id, team_abbreviation, abbreviation
