-- with: star
SELECT * FROM dim_national_teams
