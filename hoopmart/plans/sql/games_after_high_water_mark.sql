WITH stored AS (SELECT * FROM season_rows WHERE landed_at < '2025-02-01'),
unstored AS (
    SELECT game_id, min(game_date) AS game_date, (SELECT max(game_date) FROM stored) AS mark
    FROM season_rows ANTI JOIN stored USING (game_id) GROUP BY game_id
)
SELECT *, mark + 1 AS begin_date, if(game_date >= mark + 1, 'new', 'missed') AS status
FROM unstored WHERE mark IS NOT NULL
