-- with: star
SELECT l.team_side, count(*)::BIGINT AS shots, count(*) FILTER (WHERE s.shot_type = 'goal')::BIGINT AS goals,
  coalesce(sum(s.xg), 0.0) AS xg, count(*) FILTER (WHERE s.shot_type = 'goal') / count(*) AS conversion_rate
FROM trusted_shots s JOIN trusted_lineups l ON l.player_id = s.player_id AND l.match_id = s.match_id
WHERE s.result IS DISTINCT FROM 'own'
GROUP BY l.team_side
