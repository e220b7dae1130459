SELECT id AS team_id, full_name, abbreviation, nickname, year_founded,
       'https://img.example.org/logos/' || id || '/primary/L/logo.svg' AS team_url_logo
FROM teams
