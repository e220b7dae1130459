SELECT level, if(level > 0, coalesce(basic, 'Unknown'), 'All') AS shot_zone_basic,
       if(level > 1, coalesce(area, 'Unknown'), 'All') AS shot_zone_area,
       count(*) AS attempts, sum(shot_made)::BIGINT AS made, count(DISTINCT player_id) AS shooters,
       avg(shot_made) AS fg_pct, avg(shot_made * worth) AS points_per_shot
FROM (
    SELECT unnest([0, 1, 2]) AS level, shot_zone_basic AS basic, shot_zone_area AS area, player_id,
           shot_made, if(shot_type LIKE '3%', 3, 2) AS worth
    FROM described_shots WHERE shot_made IN (0, 1)
)
GROUP BY ALL
