-- with: star
SELECT g.player_id, p.player_name, t.team_code, p.player_position, g.goals
FROM (SELECT player_id, count(*)::BIGINT AS goals FROM fact_shots WHERE shot_type = 'goal' GROUP BY player_id) g
JOIN dim_player p ON p.player_id = g.player_id
LEFT JOIN first_team f ON f.player_id = g.player_id
LEFT JOIN dim_national_teams t ON t.team_key = f.team_key
ORDER BY g.goals DESC, g.player_id LIMIT 10
