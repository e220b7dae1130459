SELECT locations.*, count(event_id) AS shots, count(*) FILTER (shot_made = 1) AS made
FROM locations LEFT JOIN shots USING (loc_x, loc_y)
GROUP BY ALL
