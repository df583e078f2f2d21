-- with: star
SELECT m.player_id, m.minutes, coalesce(s.xg, 0.0) AS xg, coalesce(s.goals, 0)::BIGINT AS goals,
  coalesce(s.xg, 0.0) * 90 / m.minutes AS xg_per_90, coalesce(s.goals, 0) * 90 / m.minutes AS goals_per_90
FROM (SELECT player_id, sum(minutes_played)::BIGINT AS minutes FROM fact_player_match GROUP BY player_id) m
LEFT JOIN (SELECT player_id, coalesce(sum(xg), 0.0) AS xg, count(*) FILTER (WHERE shot_type = 'goal') AS goals
           FROM non_own GROUP BY player_id) s ON s.player_id = m.player_id
WHERE m.minutes > 0
