-- with: star
SELECT p.team_key, t.team_name, p.penalties, p.scored, p.scored / p.penalties AS conversion_rate
FROM (SELECT team_key, count(*)::BIGINT AS penalties, count(*) FILTER (WHERE shot_type = 'goal')::BIGINT AS scored
      FROM non_own WHERE situation = 'penalty' GROUP BY team_key) p
LEFT JOIN dim_national_teams t ON t.team_key = p.team_key
