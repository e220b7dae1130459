-- Rows that wait are not lost, so each run adds what one that read everything would add.
SELECT table_name, run AS load_run,
       count(*) FILTER (loaded_rows.load_run = run) AS rows_added,
       count(*) FILTER (loaded_rows.load_run <= run) AS rows_total
FROM (SELECT table_name, unnest([1, 2]) AS run FROM loaded_tables)
LEFT JOIN loaded_rows USING (table_name)
GROUP BY table_name, run
