-- with: star
SELECT player_id, match_id, count(*)::BIGINT AS n FROM trusted_lineups
GROUP BY player_id, match_id HAVING count(*) > 1
