-- with: star
SELECT * FROM trusted_shots
