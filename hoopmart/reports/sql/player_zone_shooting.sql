SELECT player_id, shot_zone_area, shot_zone_range,
       coalesce(sum(shot_attempted), 0)::BIGINT AS attempts,
       coalesce(sum(shot_made), 0)::BIGINT AS made, made / nullif(attempts, 0) AS fg_pct
FROM described_shots GROUP BY player_id, shot_zone_area, shot_zone_range
