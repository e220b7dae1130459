WITH entries AS (
    SELECT DISTINCT ON (seq, player_id) game_id, player_id, pts, reb, assists,
           seq = min(seq) OVER game AS in_first, seq = max(seq) OVER game AS in_latest
    FROM box_entries WHERE player_id IS NOT NULL
    WINDOW game AS (PARTITION BY game_id) ORDER BY row_position
)
SELECT game_id, player_id,
       CASE WHEN a.in_first IS NULL THEN 'inserted' WHEN b.in_latest IS NULL THEN 'deleted'
            WHEN (a.pts, a.reb, a.assists) IS DISTINCT FROM (b.pts, b.reb, b.assists) THEN 'updated'
            ELSE 'unchanged' END AS action,
       a.pts AS old_pts, a.reb AS old_reb, a.assists AS old_assists,
       b.pts AS new_pts, b.reb AS new_reb, b.assists AS new_assists
FROM (SELECT * FROM entries WHERE in_first) a
FULL JOIN (SELECT * FROM entries WHERE in_latest) b USING (game_id, player_id)
