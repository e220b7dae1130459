WITH active_lines AS (SELECT * FROM lines SEMI JOIN players USING (player_id)),
star_locations AS (
    SELECT DISTINCT ON (loc_x, loc_y) loc_x, loc_y, shot_type AS location_type
    FROM located_rows SEMI JOIN whole_games USING (game_id) ORDER BY seq, row_position
),
leads AS (
    SELECT game_id, count(*) AS lead_steps, arg_max(lead, step) AS final_lead
    FROM timeline GROUP BY game_id
),
charts AS (
    SELECT game_id, count(*) AS charted_shots,
           count(*) FILTER (location_type = '3PT Shot') AS charted_threes,
           count(DISTINCT (player_id, floor(loc_x / 50), floor(loc_y / 50)))
               FILTER (loc_x BETWEEN -250 AND 250 AND loc_y BETWEEN -47 AND 422) AS density_rows
    FROM shots SEMI JOIN players USING (player_id) JOIN star_locations USING (loc_x, loc_y)
    GROUP BY game_id
),
side_sums AS (
    SELECT game_id, homeoraway, count(*) AS sheet_rows,
           coalesce(sum(fgm), 0) AS made, coalesce(sum(fga), 0) AS tried,
           ((200 * made + tried) // nullif(2 * tried, 0) * 0.01)::DECIMAL(7, 2) AS side_pct
    FROM active_lines GROUP BY game_id, homeoraway
),
sheets AS (
    SELECT game_id, sum(sheet_rows)::BIGINT AS sheet_rows,
           max(side_pct) FILTER (homeoraway = 'Home') AS home_fg_pct,
           max(side_pct) FILTER (homeoraway = 'Away') AS visiting_fg_pct
    FROM side_sums GROUP BY game_id
),
top_scorers AS (
    SELECT DISTINCT ON (game_id) game_id, player_id AS top_scorer_id
    FROM active_lines WHERE played = 1 AND pts IS NOT NULL ORDER BY pts DESC, player_id
)
SELECT game_id, game_date || ' ' || home.abbreviation || ' VS ' || away.abbreviation AS label,
       coalesce(lead_steps, 0) AS lead_steps, final_lead,
       coalesce(charted_shots, 0) AS charted_shots, coalesce(charted_threes, 0) AS charted_threes,
       coalesce(density_rows, 0) AS density_rows, coalesce(sheet_rows, 0) AS sheet_rows,
       home_fg_pct, visiting_fg_pct, top_scorer_id
FROM whole_games
LEFT JOIN teams home ON home.id = home_team_id
LEFT JOIN teams away ON away.id = visiting_team_id
LEFT JOIN leads USING (game_id)
LEFT JOIN charts USING (game_id)
LEFT JOIN sheets USING (game_id)
LEFT JOIN top_scorers USING (game_id)
