WITH latest AS (
    SELECT DISTINCT ON (game_id) game_id, period, seq FROM polls
    WHERE period IS NOT NULL AND len(home) > 0 AND len(away) > 0
    ORDER BY period DESC, seq DESC
)
SELECT game_id, period, (sum(points) FILTER (at_home))::BIGINT AS home_points,
       (sum(points) FILTER (NOT at_home))::BIGINT AS away_points,
       any_value(player_id ORDER BY points DESC, player_id) AS top_player_id,
       try_cast(max(points) FILTER (player_id IS NOT NULL) AS INT) AS top_points
FROM latest JOIN (SELECT *, coalesce(pts, 0) AS points FROM poll_entries) USING (seq)
GROUP BY game_id, period
