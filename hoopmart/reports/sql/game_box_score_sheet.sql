SELECT game_id, player_id, homeoraway, (row_number() OVER sheet)::INT AS sheet_row, full_name,
       jersey_number, starter, played,
       CASE WHEN regexp_full_match(minutes_played, 'PT[0-9]{2}M[0-9]{2}\.[0-9]{2}S')
            THEN minutes_played[3:4]::INT * 60 + minutes_played[6:7]::INT END AS seconds_played,
       lines.pts, lines.reb, assists, stl, blocks, turnovers, fgm, fga, fg3m, fg3a, ftm, fta,
       plus_minus, not_playing_reason
FROM lines JOIN players USING (player_id)
WINDOW sheet AS (PARTITION BY game_id, homeoraway
                 ORDER BY starter IS DISTINCT FROM 1, lines.pts DESC NULLS LAST, player_id)
