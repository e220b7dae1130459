SELECT request_game_id, count(*) AS documents, count(*) FILTER (failed) AS skipped,
       count(*) FILTER (NOT failed AND len(data) = 0) AS empty,
       sum(if(failed, 0, len(data)))::BIGINT AS data_rows,
       sum(if(failed, 0, len(data) - len(whole_rows)))::BIGINT AS ragged_rows,
       count(DISTINCT request_player_id) - count(DISTINCT request_player_id) FILTER (NOT failed)
           AS unanswered_players
FROM (
    SELECT DISTINCT ON (seq) *, headers IS NULL OR data IS NULL AS failed,
           list_filter(data, lambda cells: len(cells) = len(headers)) AS whole_rows
    FROM shot_chart
)
GROUP BY request_game_id
