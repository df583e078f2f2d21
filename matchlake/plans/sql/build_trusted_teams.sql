-- with: star
SELECT * FROM trusted_teams
