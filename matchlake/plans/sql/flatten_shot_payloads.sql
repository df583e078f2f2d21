WITH g AS (
  SELECT match_id, fetched_at, body FROM shot_payloads
  WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
)
SELECT TRY_CAST(json_extract_string(s, '$.id') AS BIGINT) AS shot_id, match_id::BIGINT AS match_id,
  TRY_CAST(json_extract_string(s, '$.player.id') AS BIGINT) AS player_id,
  json_extract_string(s, '$.player.name') AS player_name,
  TRY_CAST(json_extract_string(s, '$.xg') AS DOUBLE) AS xg,
  TRY_CAST(json_extract_string(s, '$.xgot') AS DOUBLE) AS xgot,
  TRY_CAST(trunc(TRY_CAST(json_extract_string(s, '$.time') AS DOUBLE)) AS INTEGER) AS minute,
  TRY_CAST(trunc(TRY_CAST(json_extract_string(s, '$.addedTime') AS DOUBLE)) AS INTEGER) AS added_time,
  TRY_CAST(json_extract_string(s, '$.playerCoordinates.x') AS DOUBLE) AS coord_x,
  TRY_CAST(json_extract_string(s, '$.playerCoordinates.y') AS DOUBLE) AS coord_y,
  json_extract_string(s, '$.shotType') AS shot_type,
  json_extract_string(s, '$.situation') AS situation,
  json_extract_string(s, '$.bodyPart') AS body_part,
  json_extract_string(s, '$.goalType') AS goal_type,
  fetched_at
FROM g, unnest(json_extract(body, '$.shotmap[*]')) AS t(s)
