WITH held AS (
    SELECT *, coalesce(lead(period_end - clock) OVER game, period_end) - period_end + clock AS span,
           lag(sign(lead)) OVER (PARTITION BY game_id, lead = 0 ORDER BY step) AS last_sign
    FROM timeline WINDOW game AS (PARTITION BY game_id ORDER BY step)
)
SELECT game_id, (count(*) FILTER (sign(lead) <> last_sign))::INT AS lead_changes,
       (count(*) FILTER (lead = 0 AND htm_pts <> 0))::INT AS ties,
       greatest(max(lead), 0) AS max_home_lead, greatest(-min(lead), 0) AS max_visitor_lead,
       arg_max(lead, step) AS final_lead,
       coalesce(sum(span) FILTER (lead > 0), 0)::BIGINT AS home_seconds,
       coalesce(sum(span) FILTER (lead < 0), 0)::BIGINT AS visitor_seconds
FROM held GROUP BY game_id
