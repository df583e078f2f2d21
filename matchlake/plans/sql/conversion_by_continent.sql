-- with: star
SELECT continent, situation, goals, total_shots,
  (CASE WHEN (total_shots) > 0 THEN (((goals) * 100 // (total_shots)) + CASE WHEN 2 * ((goals) * 100 % (total_shots)) > (total_shots) OR (2 * ((goals) * 100 % (total_shots)) = (total_shots) AND ((goals) * 100 // (total_shots)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END) AS conversion_rate
FROM (SELECT t.continent, s.situation, count(*) FILTER (WHERE s.shot_type = 'goal')::BIGINT AS goals,
             count(s.xg)::BIGINT AS total_shots
      FROM non_own s JOIN dim_national_teams t ON t.team_key = s.team_key
      WHERE t.continent IS NOT NULL AND s.situation IS NOT NULL
      GROUP BY t.continent, s.situation)
WHERE goals > 0
