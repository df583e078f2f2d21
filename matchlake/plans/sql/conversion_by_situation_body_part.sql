-- with: star
SELECT situation, body_part, count(*)::BIGINT AS shots,
  count(*) FILTER (WHERE shot_type = 'goal')::BIGINT AS goals, coalesce(sum(xg), 0.0) AS xg,
  count(*) FILTER (WHERE shot_type = 'goal') / count(*) AS conversion_rate
FROM non_own GROUP BY situation, body_part
