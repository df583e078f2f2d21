-- with: star
SELECT * FROM dim_player
