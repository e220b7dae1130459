WITH results AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS game,
           game - row_number() OVER (PARTITION BY team_id, wl ORDER BY game_date, game_id) AS run
    FROM team_rows
    WHERE wl IN ('W', 'L') AND game_date BETWEEN DATE '2024-10-22' AND DATE '2025-05-31'
),
streaks AS (
    SELECT *, count(*) OVER (PARTITION BY team_id, wl, run) * if(wl = 'W', 1, -1) AS streak
    FROM results
)
SELECT id AS team_id, count(*) FILTER (wl = 'W') AS wins, count(*) FILTER (wl = 'L') AS losses,
       count(*) FILTER (wl = 'W' AND contains(matchup, 'vs.')) AS home_wins,
       count(*) FILTER (wl = 'L' AND contains(matchup, 'vs.')) AS home_losses,
       wins / nullif(wins + losses, 0) AS win_pct, avg(plus_minus) AS avg_margin,
       greatest(max(streak), 0)::INT AS longest_win_streak,
       coalesce(arg_max(streak, game), 0)::INT AS current_streak
FROM teams LEFT JOIN streaks ON id = team_id
GROUP BY id
