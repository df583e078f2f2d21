-- with: star
SELECT * FROM fact_player_match
