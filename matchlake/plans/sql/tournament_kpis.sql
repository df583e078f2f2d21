-- with: star
SELECT
  (SELECT count(DISTINCT match_id) FROM dim_match)::BIGINT AS matches,
  (SELECT count(*) FILTER (WHERE shot_type = 'goal') FROM fact_shots)::BIGINT AS goals,
  (SELECT count(*) FROM non_own)::BIGINT AS shots,
  (SELECT coalesce(sum(xg), 0.0) FROM non_own) AS xg
