SELECT table_name, tick,
       count(load_run) FILTER (tick = CASE WHEN table_name IN ('games', 'team_stats') THEN 1
                                           WHEN table_name = 'game_players' THEN 3
                                           ELSE 2 END) AS rows_added
FROM (SELECT table_name, unnest([1, 2, 3, 4]) AS tick FROM loaded_tables)
LEFT JOIN loaded_rows USING (table_name)
GROUP BY table_name, tick
