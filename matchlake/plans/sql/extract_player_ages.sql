WITH u AS (
  SELECT player_id::BIGINT AS player_id, attempt, fetched_at,
         TRY_CAST(json_extract_string(body, '$.player.dateOfBirthTimestamp') AS BIGINT) AS ts
  FROM player_payloads
  WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
),
f AS (
  SELECT player_id, DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS b FROM u
  WHERE ts IS NOT NULL AND ts <> 0
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY attempt, fetched_at, ts) = 1
)
SELECT player_id,
  (2026 - year(b) - CASE WHEN 7 * 100 + 20 < month(b) * 100 + day(b) THEN 1 ELSE 0 END)::INTEGER AS age
FROM f
