-- with: star
SELECT a.player_id, p.player_name, t.team_code, a.matches, a.assists
FROM (SELECT player_id, sum(assists)::BIGINT AS assists, count(DISTINCT match_id)::BIGINT AS matches
      FROM fact_player_match GROUP BY player_id) a
JOIN dim_player p ON p.player_id = a.player_id
LEFT JOIN first_team f ON f.player_id = a.player_id
LEFT JOIN dim_national_teams t ON t.team_key = f.team_key
WHERE a.assists > 0
ORDER BY a.assists DESC, a.player_id LIMIT 10
