WITH grid AS (
    SELECT cell_x::INT AS cell_x, unnest(range(-5, 43))::INT AS cell_y
    FROM range(-25, 26) AS across (cell_x)
),
counted AS (
    SELECT floor(loc_x / 10) AS x, floor(loc_y / 10) AS y, count(*) AS n, sum(shot_made) AS made
    FROM shots
    WHERE shot_made IN (0, 1) AND loc_x BETWEEN -250 AND 250 AND loc_y BETWEEN -47 AND 422
    GROUP BY ALL
),
weighed AS (
    SELECT *, exp(-((x - cell_x) ^ 2 + (y - cell_y) ^ 2) / 4.5) AS weight
    FROM grid LEFT JOIN counted ON abs(x - cell_x) <= 3 AND abs(y - cell_y) <= 3
)
SELECT cell_x, cell_y, coalesce(sum(n) FILTER (x = cell_x AND y = cell_y), 0)::BIGINT AS shots,
       coalesce(sum(weight * n), 0) AS density,
       sum(weight * made) / sum(weight * n) AS smoothed_fg_pct
FROM weighed GROUP BY cell_x, cell_y
