SELECT game_id, min(listed) AS listed_at, min(box) AS box_at, min(scored) AS scores_at,
       min(charted) AS shots_at,
       if(list_count([listed_at, box_at, scores_at, shots_at]) = 4,
          greatest(listed_at, box_at, scores_at, shots_at), NULL) AS ready_at
FROM (
    SELECT game_id, landed_at AS listed FROM league_games
    UNION ALL BY NAME
    SELECT game_id, if(len(home_team.players) * len(away_team.players) > 0, landed_at, NULL) AS box
    FROM box_scores
    UNION ALL BY NAME
    SELECT game_id, if(htm_pts IS NOT NULL, landed_at, NULL) AS scored FROM plays
    UNION ALL BY NAME
    SELECT request_game_id AS game_id,
           if(headers IS NOT NULL AND len(data) > 0, landed_at, NULL) AS charted
    FROM shot_chart
)
WHERE game_id IS NOT NULL
GROUP BY game_id
