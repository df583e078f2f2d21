-- with: star
SELECT * FROM trusted_ages
