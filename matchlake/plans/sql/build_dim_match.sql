-- with: star
SELECT * FROM dim_match
