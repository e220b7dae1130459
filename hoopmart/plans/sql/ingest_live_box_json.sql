SELECT seq, game_id,
       CASE WHEN body IS NULL THEN 'no_body' WHEN answer IS NULL THEN 'malformed'
            WHEN len(home) + len(away) = 0 THEN 'no_players' ELSE 'ok' END AS status,
       period, len(home)::INT AS home_players, len(away)::INT AS away_players,
       home_points, away_points
FROM polls LEFT JOIN (
    SELECT seq, (sum(pts) FILTER (at_home))::BIGINT AS home_points,
           (sum(pts) FILTER (NOT at_home))::BIGINT AS away_points
    FROM poll_entries GROUP BY seq
) USING (seq)
