WITH latest AS (
    SELECT DISTINCT ON (player_id, in_batch) player_id, landed_at >= '2025-02-01' AS in_batch,
           struct_pack(team_id, player_first_name, player_last_name, jersey_number, "position") AS p
    FROM listings ORDER BY seq DESC, row_position DESC
)
SELECT player_id, unnest(coalesce(batch.p, target.p)),
       CASE WHEN target.p IS NULL THEN 'inserted'
            WHEN batch.p IS NOT NULL AND batch.p IS DISTINCT FROM target.p THEN 'updated'
            ELSE 'unchanged' END AS action,
       target.p.team_id AS previous_team_id
FROM (SELECT * FROM latest WHERE NOT in_batch) target
FULL JOIN (SELECT * FROM latest WHERE in_batch) batch USING (player_id)
