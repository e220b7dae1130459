SELECT * EXCLUDE (seq, landed_at, row_position, not_playing_reason, not_playing_description)
FROM loaded_lines
