SELECT loc_x, loc_y, count(*) AS estimated_shots, (sum(count(*)) OVER ())::BIGINT AS total_shots
FROM described_shots GROUP BY loc_x, loc_y
QUALIFY estimated_shots >= 0.0005 * total_shots
