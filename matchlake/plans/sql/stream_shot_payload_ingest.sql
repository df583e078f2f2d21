WITH g AS (
  SELECT match_id, fetched_at, body FROM shot_payloads
  WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
),
flat AS (
  SELECT TRY_CAST(json_extract_string(s, '$.id') AS BIGINT) AS shot_id, match_id::BIGINT AS match_id,
    TRY_CAST(json_extract_string(s, '$.player.id') AS BIGINT) AS player_id,
    json_extract_string(s, '$.player.name') AS player_name,
    TRY_CAST(json_extract_string(s, '$.xg') AS DOUBLE) AS xg,
    TRY_CAST(json_extract_string(s, '$.xgot') AS DOUBLE) AS xgot,
    TRY_CAST(trunc(TRY_CAST(json_extract_string(s, '$.time') AS DOUBLE)) AS INTEGER) AS shot_minute,
    TRY_CAST(trunc(TRY_CAST(json_extract_string(s, '$.addedTime') AS DOUBLE)) AS INTEGER) AS added_time,
    TRY_CAST(json_extract_string(s, '$.playerCoordinates.x') AS DOUBLE) AS coord_x,
    TRY_CAST(json_extract_string(s, '$.playerCoordinates.y') AS DOUBLE) AS coord_y,
    json_extract_string(s, '$.shotType') AS shot_type,
    json_extract_string(s, '$.situation') AS situation,
    json_extract_string(s, '$.bodyPart') AS body_part,
    json_extract_string(s, '$.goalType') AS result,
    fetched_at
  FROM g, unnest(json_extract(body, '$.shotmap[*]')) AS t(s)
)
SELECT shot_id, match_id, player_id, player_name, xg, xgot, shot_minute, coalesce(added_time, 0) AS added_time,
       coord_x, coord_y, shot_type, situation, body_part, coalesce(result, 'no-goal') AS result
FROM flat
WHERE shot_id IS NOT NULL AND match_id IS NOT NULL AND player_id IS NOT NULL AND coord_x IS NOT NULL AND coord_y IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shot_id ORDER BY fetched_at DESC, match_id NULLS LAST, player_id NULLS LAST,
  player_name NULLS LAST, xg NULLS LAST, xgot NULLS LAST, shot_minute NULLS LAST, added_time NULLS LAST,
  coord_x NULLS LAST, coord_y NULLS LAST, shot_type NULLS LAST, situation NULLS LAST, body_part NULLS LAST,
  result NULLS LAST) = 1
