WITH latest_lines AS (
    SELECT DISTINCT ON (game_id, player_id) * FROM (
        SELECT * FROM box_entries WHERE player_id IS NOT NULL
        QUALIFY seq = max(seq) OVER (PARTITION BY game_id)
    )
    ORDER BY row_position
),
latest_players AS (
    SELECT DISTINCT ON (player_id) player_id, team_id, jersey_number
    FROM listings ORDER BY seq DESC, row_position DESC
)
SELECT latest_lines.* EXCLUDE (
           seq, landed_at, row_position, not_playing_reason, not_playing_description),
       seq AS source_seq, team_id AS current_team_id, jersey_number, not_playing_reason,
       game_id NOT IN (SELECT game_id FROM excluded_games) AS in_bridge
FROM latest_lines SEMI JOIN whole_games USING (game_id) JOIN latest_players USING (player_id)
