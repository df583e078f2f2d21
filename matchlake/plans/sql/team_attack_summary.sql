-- with: star
SELECT r.team_key, t.team_name, r.goals, (CAST((CASE WHEN (r.xs) * 100 - floor((r.xs) * 100) = 0.5 THEN floor((r.xs) * 100) + CASE WHEN floor((r.xs) * 100) % 2 = 0 THEN 0 ELSE 1 END ELSE round((r.xs) * 100) END) / 100 AS DOUBLE) + 0.0) AS xg, (CAST((CASE WHEN (r.xos) * 100 - floor((r.xos) * 100) = 0.5 THEN floor((r.xos) * 100) + CASE WHEN floor((r.xos) * 100) % 2 = 0 THEN 0 ELSE 1 END ELSE round((r.xos) * 100) END) / 100 AS DOUBLE) + 0.0) AS xgot FROM (
  SELECT team_key, count(*) FILTER (WHERE shot_type = 'goal')::BIGINT AS goals, coalesce(sum(CAST(CAST(xg AS VARCHAR) AS DECIMAL(38,18))), 0::DECIMAL(38,18)) AS xs, coalesce(sum(CAST(CAST(xgot AS VARCHAR) AS DECIMAL(38,18))), 0::DECIMAL(38,18)) AS xos
  FROM non_own GROUP BY team_key) r
LEFT JOIN dim_national_teams t ON t.team_key = r.team_key
ORDER BY r.goals DESC, r.team_key LIMIT 16
