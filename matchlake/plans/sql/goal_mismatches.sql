-- with: star
SELECT player_id, match_id, l.goals AS lineup_goals, coalesce(s.goals, 0)::BIGINT AS shot_goals
FROM (SELECT player_id, match_id, max(goals)::BIGINT AS goals FROM trusted_lineups GROUP BY ALL) l
FULL JOIN (SELECT player_id, match_id, count(*) AS goals FROM trusted_shots
           WHERE shot_type = 'goal' AND result IS DISTINCT FROM 'own' GROUP BY ALL) s USING (player_id, match_id)
WHERE l.goals IS DISTINCT FROM coalesce(s.goals, 0)
