WITH r AS (
  SELECT id AS raw_id, match_id AS raw_match_id, player_id AS raw_player_id,
    CASE WHEN isfinite(TRY_CAST(trim(id) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(id) AS DOUBLE)) AS BIGINT) END AS shot_id,
    CASE WHEN isfinite(TRY_CAST(trim(match_id) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(match_id) AS DOUBLE)) AS BIGINT) END AS m_id,
    CASE WHEN isfinite(TRY_CAST(trim(player_id) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(player_id) AS DOUBLE)) AS BIGINT) END AS p_id,
    player_name,
    CASE WHEN isfinite(TRY_CAST(trim(xg) AS DOUBLE)) THEN TRY_CAST(trim(xg) AS DOUBLE) END AS xg,
    CASE WHEN isfinite(TRY_CAST(trim(xgot) AS DOUBLE)) THEN TRY_CAST(trim(xgot) AS DOUBLE) END AS xgot,
    CASE WHEN isfinite(TRY_CAST(trim(time_minute) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(time_minute) AS DOUBLE)) AS INTEGER) END AS shot_minute,
    coalesce(CASE WHEN isfinite(TRY_CAST(trim(added_time) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(added_time) AS DOUBLE)) AS INTEGER) END, 0) AS added_time,
    CASE WHEN isfinite(TRY_CAST(trim(player_coordinates_x) AS DOUBLE)) THEN TRY_CAST(trim(player_coordinates_x) AS DOUBLE) END AS coord_x,
    CASE WHEN isfinite(TRY_CAST(trim(player_coordinates_y) AS DOUBLE)) THEN TRY_CAST(trim(player_coordinates_y) AS DOUBLE) END AS coord_y,
    shot_type, situation, body_part, coalesce(goal_type, 'no-goal') AS result
  FROM raw_shotmap
)
SELECT raw_id, raw_match_id, raw_player_id, shot_id,
  CASE WHEN shot_id IS NULL OR m_id IS NULL OR p_id IS NULL THEN 'missing_key' ELSE 'missing_coordinate' END AS reason
FROM r WHERE shot_id IS NULL OR m_id IS NULL OR p_id IS NULL OR coord_x IS NULL OR coord_y IS NULL
UNION ALL
SELECT raw_id, raw_match_id, raw_player_id, shot_id, 'duplicate'
FROM (SELECT raw_id, raw_match_id, raw_player_id, shot_id,
             row_number() OVER (PARTITION BY shot_id ORDER BY m_id NULLS LAST, p_id NULLS LAST, player_name NULLS LAST,
               xg NULLS LAST, xgot NULLS LAST, shot_minute NULLS LAST, added_time NULLS LAST, coord_x NULLS LAST,
               coord_y NULLS LAST, shot_type NULLS LAST, situation NULLS LAST, body_part NULLS LAST, result NULLS LAST,
               raw_id NULLS LAST, raw_match_id NULLS LAST, raw_player_id NULLS LAST) AS rn
      FROM r WHERE shot_id IS NOT NULL AND m_id IS NOT NULL AND p_id IS NOT NULL
                AND coord_x IS NOT NULL AND coord_y IS NOT NULL)
WHERE rn > 1
