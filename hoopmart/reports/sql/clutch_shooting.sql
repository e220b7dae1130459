WITH late AS (
    SELECT *, 60 * minutes_remaining::BIGINT + seconds_remaining AS shot_clock
    FROM shots SEMI JOIN timeline USING (game_id)
    WHERE current_period >= 4 AND shot_clock <= 300
),
judged AS (
    SELECT player_id, shot_made, coalesce(arg_max(lead, step), 0) AS margin
    FROM late LEFT JOIN timeline t ON t.game_id = late.game_id
     AND (period < late.current_period OR period = late.current_period AND clock > shot_clock)
    GROUP BY late.game_id, event_id, player_id, shot_made
)
SELECT player_id, count(*) AS attempts, count(*) FILTER (shot_made = 1) AS made,
       made / attempts AS fg_pct
FROM judged WHERE abs(margin) <= 5 GROUP BY player_id
