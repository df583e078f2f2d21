-- with: payloads
, logs AS (
  SELECT 'match' AS endpoint, match_id::BIGINT AS match_id, status, fetched_at,
         status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                        AND coalesce(json_type(body, '$.event'), 'NULL') <> 'NULL' END, false) AS good
  FROM match_payloads
  UNION ALL
  SELECT 'lineups', match_id::BIGINT, status, fetched_at,
         status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                        AND (coalesce(json_type(body, '$.home'), 'NULL') <> 'NULL'
                                             OR coalesce(json_type(body, '$.away'), 'NULL') <> 'NULL') END, false)
  FROM lineup_payloads
  UNION ALL
  SELECT 'shots', match_id::BIGINT, status, fetched_at,
         status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                        AND coalesce(json_type(body, '$.shotmap'), 'NULL') <> 'NULL' END, false)
  FROM shot_payloads
),
summary AS (
  SELECT match_id, endpoint, count(*)::BIGINT AS attempts, bool_or(good) AS has_good,
         arg_max(status, (fetched_at, status))::INTEGER AS last_status
  FROM logs GROUP BY match_id, endpoint
),
wanted AS (
  SELECT d.match_id, e.endpoint
  FROM (SELECT DISTINCT match_id FROM calendar_ids WHERE match_id IS NOT NULL) d,
       (VALUES ('match'), ('lineups'), ('shots')) e(endpoint)
)
SELECT w.match_id, w.endpoint, coalesce(s.attempts, 0)::BIGINT AS attempts, s.last_status
FROM wanted w LEFT JOIN summary s ON s.match_id = w.match_id AND s.endpoint = w.endpoint
WHERE NOT coalesce(s.has_good, false)
