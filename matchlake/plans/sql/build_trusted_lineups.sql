-- with: star
SELECT * FROM trusted_lineups
