-- Percentages are rounded half up in whole numbers, where no tie can be lost.
SELECT *, ((200 * fgm + fga) // nullif(2 * fga, 0) * 0.01)::DECIMAL(7, 2) AS fg_pct,
       ((200 * fg3m + fg3a) // nullif(2 * fg3a, 0) * 0.01)::DECIMAL(7, 2) AS fg3_pct,
       ((200 * ftm + fta) // nullif(2 * fta, 0) * 0.01)::DECIMAL(7, 2) AS ft_pct
FROM (
    SELECT game_id, homeoraway,
           coalesce(sum(fgm), 0)::BIGINT AS fgm, coalesce(sum(fga), 0)::BIGINT AS fga,
           coalesce(sum(fg3m), 0)::BIGINT AS fg3m, coalesce(sum(fg3a), 0)::BIGINT AS fg3a,
           coalesce(sum(ftm), 0)::BIGINT AS ftm, coalesce(sum(fta), 0)::BIGINT AS fta
    FROM lines GROUP BY ALL
)
