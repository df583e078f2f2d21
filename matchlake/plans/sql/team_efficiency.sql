-- with: star
SELECT r.team_key, t.team_name, t.continent, r.goals, (CAST((CASE WHEN (r.xg) * 100 - floor((r.xg) * 100) = 0.5 THEN floor((r.xg) * 100) + CASE WHEN floor((r.xg) * 100) % 2 = 0 THEN 0 ELSE 1 END ELSE round((r.xg) * 100) END) / 100 AS DOUBLE) + 0.0) AS xg, (CAST((CASE WHEN (r.goals - r.xg) * 100 - floor((r.goals - r.xg) * 100) = 0.5 THEN floor((r.goals - r.xg) * 100) + CASE WHEN floor((r.goals - r.xg) * 100) % 2 = 0 THEN 0 ELSE 1 END ELSE round((r.goals - r.xg) * 100) END) / 100 AS DOUBLE) + 0.0) AS plus_minus
FROM (SELECT team_key, goals,
        (CASE WHEN xs * 100 - floor(xs * 100) = 0.5 THEN floor(xs * 100) + CASE WHEN floor(xs * 100) % 2 = 0 THEN 0 ELSE 1 END
              ELSE round(xs * 100) END) / 100 AS xg
      FROM (SELECT team_key, count(*) FILTER (WHERE shot_type = 'goal')::BIGINT AS goals, coalesce(sum(CAST(CAST(xg AS VARCHAR) AS DECIMAL(38,18))), 0::DECIMAL(38,18)) AS xs
            FROM non_own GROUP BY team_key)) r
LEFT JOIN dim_national_teams t ON t.team_key = r.team_key
ORDER BY plus_minus DESC, r.team_key LIMIT 10
