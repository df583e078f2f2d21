-- with: star
SELECT band_start_m, count(*)::BIGINT AS shots, count(*) FILTER (WHERE shot_type = 'goal')::BIGINT AS goals,
  coalesce(sum(xg), 0.0) AS xg, count(*) FILTER (WHERE shot_type = 'goal') / count(*) AS conversion_rate
FROM (SELECT (5 * floor(coord_x * 1.2 * 0.9144 / 5))::INTEGER AS band_start_m, shot_type, xg FROM non_own)
GROUP BY band_start_m
