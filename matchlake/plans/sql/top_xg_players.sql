-- with: star
SELECT x.player_id, p.player_name, t.team_code, p.player_position, (CAST((CASE WHEN (x.xg) * 100 - floor((x.xg) * 100) = 0.5 THEN floor((x.xg) * 100) + CASE WHEN floor((x.xg) * 100) % 2 = 0 THEN 0 ELSE 1 END ELSE round((x.xg) * 100) END) / 100 AS DOUBLE) + 0.0) AS xg
FROM (SELECT player_id, coalesce(sum(CAST(CAST(xg AS VARCHAR) AS DECIMAL(38,18))), 0::DECIMAL(38,18)) AS xg FROM non_own GROUP BY player_id) x
JOIN dim_player p ON p.player_id = x.player_id
LEFT JOIN first_team f ON f.player_id = x.player_id
LEFT JOIN dim_national_teams t ON t.team_key = f.team_key
ORDER BY x.xg DESC, x.player_id LIMIT 10
