-- with: star
SELECT bin, count(*)::BIGINT AS shots, count(*) FILTER (WHERE shot_type = 'goal')::BIGINT AS goals,
  avg(xg) AS mean_xg, count(*) FILTER (WHERE shot_type = 'goal') / count(*) AS goal_rate
FROM (SELECT least(floor(xg * 10), 9)::INTEGER AS bin, shot_type, xg FROM non_own
      WHERE xg IS NOT NULL AND xg >= 0 AND xg <= 1)
GROUP BY bin
