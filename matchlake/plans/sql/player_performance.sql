-- with: star
SELECT a.player_id, p.player_name, t.team_code, m.total_matches, a.shots, a.goals,
  (CAST((CASE WHEN (a.xg_sum) * 100 - floor((a.xg_sum) * 100) = 0.5 THEN floor((a.xg_sum) * 100) + CASE WHEN floor((a.xg_sum) * 100) % 2 = 0 THEN 0 ELSE 1 END ELSE round((a.xg_sum) * 100) END) / 100 AS DOUBLE) + 0.0) AS xg_total,
  (CASE WHEN (a.shots * 1000000000000000000::HUGEINT) > 0 THEN (((CAST(a.xg_sum * 1000000000000000000::HUGEINT AS HUGEINT)) * 100 // (a.shots * 1000000000000000000::HUGEINT)) + CASE WHEN 2 * ((CAST(a.xg_sum * 1000000000000000000::HUGEINT AS HUGEINT)) * 100 % (a.shots * 1000000000000000000::HUGEINT)) > (a.shots * 1000000000000000000::HUGEINT) OR (2 * ((CAST(a.xg_sum * 1000000000000000000::HUGEINT AS HUGEINT)) * 100 % (a.shots * 1000000000000000000::HUGEINT)) = (a.shots * 1000000000000000000::HUGEINT) AND ((CAST(a.xg_sum * 1000000000000000000::HUGEINT AS HUGEINT)) * 100 // (a.shots * 1000000000000000000::HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END) AS xg_per_shot,
  (CAST((CASE WHEN (a.xgot_sum) * 100 - floor((a.xgot_sum) * 100) = 0.5 THEN floor((a.xgot_sum) * 100) + CASE WHEN floor((a.xgot_sum) * 100) % 2 = 0 THEN 0 ELSE 1 END ELSE round((a.xgot_sum) * 100) END) / 100 AS DOUBLE) + 0.0) AS xgot_total,
  (CAST((CASE WHEN (a.goals - a.xg_sum) * 100 - floor((a.goals - a.xg_sum) * 100) = 0.5 THEN floor((a.goals - a.xg_sum) * 100) + CASE WHEN floor((a.goals - a.xg_sum) * 100) % 2 = 0 THEN 0 ELSE 1 END ELSE round((a.goals - a.xg_sum) * 100) END) / 100 AS DOUBLE) + 0.0) AS plus_minus
FROM (SELECT player_id, count(xg)::BIGINT AS shots, count(*) FILTER (WHERE shot_type = 'goal')::BIGINT AS goals,
             coalesce(sum(CAST(CAST(xg AS VARCHAR) AS DECIMAL(38,18))), 0::DECIMAL(38,18)) AS xg_sum, coalesce(sum(CAST(CAST(xgot AS VARCHAR) AS DECIMAL(38,18))), 0::DECIMAL(38,18)) AS xgot_sum
      FROM non_own GROUP BY player_id) a
JOIN dim_player p ON p.player_id = a.player_id
LEFT JOIN (SELECT player_id, count(DISTINCT match_id)::BIGINT AS total_matches FROM fact_player_match GROUP BY player_id) m
  ON m.player_id = a.player_id
LEFT JOIN first_team f ON f.player_id = a.player_id
LEFT JOIN dim_national_teams t ON t.team_key = f.team_key
ORDER BY a.goals DESC, a.player_id
