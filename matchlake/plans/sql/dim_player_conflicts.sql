-- with: star
SELECT player_id,
  (count(DISTINCT player_name) + max(CASE WHEN player_name IS NULL THEN 1 ELSE 0 END))::BIGINT AS names,
  (count(DISTINCT player_position) + max(CASE WHEN player_position IS NULL THEN 1 ELSE 0 END))::BIGINT AS positions,
  count(*)::BIGINT AS n_rows
FROM trusted_lineups GROUP BY player_id
HAVING names > 1 OR positions > 1
