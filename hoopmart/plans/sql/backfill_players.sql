SELECT * EXCLUDE (seq, landed_at, row_position, full_name),
       'https://img.example.org/headshots/260x190/' || player_id || '.png' AS player_picture_url
FROM players
