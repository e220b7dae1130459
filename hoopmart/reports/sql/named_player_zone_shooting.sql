WITH zones AS (
    SELECT player_id, shot_zone_area, shot_zone_range,
           coalesce(sum(shot_attempted), 0)::BIGINT AS attempts,
           coalesce(sum(shot_made), 0)::BIGINT AS made
    FROM described_shots GROUP BY ALL
)
SELECT *, made / nullif(attempts, 0) AS fg_pct,
       sum(made) OVER everyone / nullif(sum(attempts) OVER everyone, 0) AS overall_fg_pct
FROM zones
WINDOW everyone AS (PARTITION BY shot_zone_area, shot_zone_range)
QUALIFY player_id IN (
    SELECT player_id FROM players
    WHERE player_first_name || ' ' || player_last_name = 'Tovrel Maskeldo'
)
