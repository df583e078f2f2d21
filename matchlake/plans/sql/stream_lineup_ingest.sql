WITH g AS (
  SELECT match_id, body FROM lineup_payloads
  WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                       AND (coalesce(json_type(body, '$.home'), 'NULL') <> 'NULL'
                                            OR coalesce(json_type(body, '$.away'), 'NULL') <> 'NULL') END, false)
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, body) = 1
),
sides AS (
  SELECT match_id, 'home' AS team_side, json_extract(body, '$.home.players[*]') AS ps FROM g
  UNION ALL
  SELECT match_id, 'away' AS team_side, json_extract(body, '$.away.players[*]') AS ps FROM g
),
flat AS (
  SELECT match_id::BIGINT AS match_id, team_side,
    TRY_CAST(json_extract_string(p, '$.player.id') AS BIGINT) AS player_id,
    json_extract_string(p, '$.player.name') AS player_name,
    json_extract_string(p, '$.player.position') AS player_position,
    TRY_CAST(trunc(TRY_CAST(json_extract_string(p, '$.statistics.minutesPlayed') AS DOUBLE)) AS INTEGER) AS minutes_played,
    TRY_CAST(trunc(TRY_CAST(json_extract_string(p, '$.statistics.goals') AS DOUBLE)) AS INTEGER) AS goals,
    TRY_CAST(trunc(TRY_CAST(json_extract_string(p, '$.statistics.goalAssist') AS DOUBLE)) AS INTEGER) AS assists
  FROM sides, unnest(ps) AS t(p)
)
SELECT player_id, match_id, team_side, player_name,
  CASE coalesce(player_position, 'unknown')
    WHEN 'G' THEN 'Goalkeeper' WHEN 'D' THEN 'Defender' WHEN 'M' THEN 'Midfielder' WHEN 'F' THEN 'Forward'
    ELSE coalesce(player_position, 'unknown') END AS player_position,
  minutes_played, coalesce(goals, 0) AS goals, coalesce(assists, 0) AS assists
FROM flat WHERE player_id IS NOT NULL AND match_id IS NOT NULL AND minutes_played IS NOT NULL
