-- with: star
SELECT player_id, player_name, player_position, age FROM dim_player
WHERE player_id IN (SELECT player_id FROM non_own)
ORDER BY player_name, player_id
