WITH logs AS (
  SELECT 'match_payloads' AS source, match_id::BIGINT AS request_id, fetched_at, status, body,
         ['event'] AS keys FROM match_payloads
  UNION ALL SELECT 'lineup_payloads', match_id::BIGINT, fetched_at, status, body, ['home', 'away'] FROM lineup_payloads
  UNION ALL SELECT 'shot_payloads', match_id::BIGINT, fetched_at, status, body, ['shotmap'] FROM shot_payloads
  UNION ALL SELECT 'player_payloads', player_id::BIGINT, fetched_at, status, body, ['player'] FROM player_payloads
),
classified AS (
  SELECT source, request_id, fetched_at,
    CASE WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'empty_body'
         WHEN NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) THEN 'unparsable'
         WHEN NOT list_bool_or(list_transform(keys, lambda k: coalesce(json_type(body, '$.' || k), 'NULL') <> 'NULL'))
           THEN 'missing_object' END AS reason
  FROM logs WHERE status = 200
)
SELECT source, request_id, fetched_at, reason FROM classified WHERE reason IS NOT NULL
