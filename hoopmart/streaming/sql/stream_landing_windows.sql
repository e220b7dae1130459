SELECT time_bucket(INTERVAL 10 MINUTE, landed_at) AS window_start, count(*) AS deliveries,
       count(score) AS with_score, count(score) - count(htm_pts) AS unreadable_scores,
       count(DISTINCT game_id) AS games
FROM plays GROUP BY window_start
