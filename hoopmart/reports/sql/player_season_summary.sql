WITH played AS (
    SELECT *, CASE WHEN regexp_full_match(minutes_played, 'PT[0-9]{2}M[0-9]{2}\.[0-9]{2}S')
                   THEN minutes_played[3:4]::INT * 60 + minutes_played[6:7]::INT END AS on_court,
           len(list_filter([pts, reb, assists, stl, blocks], lambda n: n >= 10)) AS tens
    FROM lines WHERE played = 1
)
SELECT player_id, count(game_id) AS games, count(*) FILTER (starter = 1) AS starts,
       coalesce(sum(on_court), 0)::BIGINT AS seconds, coalesce(sum(pts), 0)::BIGINT AS pts,
       coalesce(sum(reb), 0)::BIGINT AS reb, coalesce(sum(assists), 0)::BIGINT AS assists,
       count(*) FILTER (tens >= 2) AS double_doubles,
       2160 * coalesce(sum(pts), 0) / nullif(sum(on_court), 0) AS pts_per_36,
       sum(coalesce(fgm, 0) + coalesce(fg3m, 0) / 2) / nullif(sum(fga), 0) AS effective_fg_pct
FROM (SELECT player_id FROM players) LEFT JOIN played USING (player_id)
GROUP BY player_id
