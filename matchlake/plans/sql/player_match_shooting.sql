-- with: star
SELECT f.player_match_key, f.player_id, f.match_id, f.team_key, f.minutes_played,
  coalesce(s.shots, 0)::BIGINT AS shots, coalesce(s.goals, 0)::BIGINT AS goals, coalesce(s.xg, 0.0) AS xg
FROM fact_player_match f
LEFT JOIN (SELECT player_id, match_id, count(*) AS shots, count(*) FILTER (WHERE shot_type = 'goal') AS goals,
                  coalesce(sum(xg), 0.0) AS xg
           FROM non_own GROUP BY player_id, match_id) s
  ON s.player_id = f.player_id AND s.match_id = f.match_id
