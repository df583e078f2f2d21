WITH g AS (
  SELECT match_id, body FROM lineup_payloads
  WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
),
sides AS (
  SELECT match_id, 'home' AS team_side, json_extract(body, '$.home.players[*]') AS ps FROM g
  UNION ALL
  SELECT match_id, 'away' AS team_side, json_extract(body, '$.away.players[*]') AS ps FROM g
)
SELECT match_id::BIGINT AS match_id, team_side,
  TRY_CAST(json_extract_string(p, '$.player.id') AS BIGINT) AS player_id,
  json_extract_string(p, '$.player.name') AS player_name,
  json_extract_string(p, '$.player.position') AS player_position,
  TRY_CAST(trunc(TRY_CAST(json_extract_string(p, '$.statistics.minutesPlayed') AS DOUBLE)) AS INTEGER) AS minutes_played,
  TRY_CAST(trunc(TRY_CAST(json_extract_string(p, '$.statistics.goals') AS DOUBLE)) AS INTEGER) AS goals,
  TRY_CAST(trunc(TRY_CAST(json_extract_string(p, '$.statistics.goalAssist') AS DOUBLE)) AS INTEGER) AS assists
FROM sides, unnest(ps) AS t(p)
