WITH logs AS (
  SELECT 'calendar_pages' AS source, fetched_at, status, body FROM calendar_pages
  UNION ALL SELECT 'match_payloads', fetched_at, status, body FROM match_payloads
  UNION ALL SELECT 'lineup_payloads', fetched_at, status, body FROM lineup_payloads
  UNION ALL SELECT 'shot_payloads', fetched_at, status, body FROM shot_payloads
  UNION ALL SELECT 'player_payloads', fetched_at, status, body FROM player_payloads
)
SELECT source, date_trunc('hour', fetched_at) AS hour, status::INTEGER AS status, count(*)::BIGINT AS responses,
       count(*) FILTER (WHERE body IS NULL)::BIGINT AS null_bodies
FROM logs GROUP BY ALL
