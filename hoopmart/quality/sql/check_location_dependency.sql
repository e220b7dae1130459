WITH variants AS (
    SELECT loc_x, loc_y, attribute, value, count(*) AS n
    FROM (
        UNPIVOT (
            SELECT r.loc_x, r.loc_y, c.shot_distance, c.shot_type, c.shot_zone_range,
                   c.shot_zone_area, c.shot_zone_basic
            FROM shot_cells c JOIN located_rows r USING (seq, row_position)
        ) ON COLUMNS('^shot_') INTO NAME attribute VALUE value
    )
    GROUP BY ALL
)
SELECT loc_x, loc_y, attribute, count(*) AS value_count, sum(n)::BIGINT AS row_count,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_rows
FROM variants GROUP BY ALL HAVING count(*) > 1
