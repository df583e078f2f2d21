-- with: star
SELECT match_id, team_key,
  count(*) FILTER (WHERE result IS DISTINCT FROM 'own')::BIGINT AS shots,
  count(*) FILTER (WHERE result IS DISTINCT FROM 'own' AND shot_type = 'goal')::BIGINT AS goals,
  coalesce(sum(xg) FILTER (WHERE result IS DISTINCT FROM 'own'), 0.0) AS xg,
  count(*) FILTER (WHERE result = 'own')::BIGINT AS own_goals
FROM fact_shots GROUP BY match_id, team_key
