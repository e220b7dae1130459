WITH named AS (SELECT game_id, homeoraway, abbreviation, pts FROM sides JOIN teams ON id = team_id)
SELECT game_id, row_number() OVER (ORDER BY game_date DESC, game_id DESC) AS list_position,
       game_date, home.abbreviation AS home_team, away.abbreviation AS visiting_team,
       home.pts AS home_pts, away.pts AS visiting_pts,
       game_date || ' ' || home.abbreviation || ' VS ' || away.abbreviation AS label
FROM named home JOIN named away USING (game_id) JOIN game_dates USING (game_id)
WHERE home.homeoraway = 'Home' AND away.homeoraway = 'Away'
