-- with: star
SELECT s.player_id, count(*)::BIGINT AS total_shots,
  count(*) FILTER (WHERE s.shot_type = 'goal')::BIGINT AS total_goals,
  sum(coalesce(s.xg, 0.0)) AS total_xg, sum(coalesce(s.xg, 0.0)) / count(*) AS xg_per_shot,
  avg(s.coord_x) * 1.2 * 0.9144 AS avg_distance_meters, 100 - avg(s.coord_x) AS avg_pitch_x
FROM non_own s JOIN dim_player p ON p.player_id = s.player_id
GROUP BY s.player_id
