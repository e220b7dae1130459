SELECT game_id, player_id, fga::INT AS box_fga, fgm::INT AS box_fgm,
       count(*) FILTER (shot_attempted = 1) AS chart_fga,
       count(*) FILTER (shot_made = 1) AS chart_fgm,
       CASE WHEN count(homeoraway) = 0 THEN 'no_line'
            WHEN count(event_id) = 0 AND fga > 0 THEN 'no_shots'
            WHEN fga <> chart_fga OR fgm <> chart_fgm THEN 'differ' END AS problem
FROM lines FULL JOIN shots USING (game_id, player_id)
GROUP BY game_id, player_id, fga, fgm
HAVING problem IS NOT NULL
