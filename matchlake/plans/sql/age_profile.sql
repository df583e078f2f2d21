-- with: star
SELECT p.age, count(DISTINCT s.player_id)::BIGINT AS players, count(*)::BIGINT AS shots,
  count(*) FILTER (WHERE s.shot_type = 'goal')::BIGINT AS goals, coalesce(sum(s.xg), 0.0) AS xg
FROM non_own s JOIN dim_player p ON p.player_id = s.player_id
GROUP BY p.age
