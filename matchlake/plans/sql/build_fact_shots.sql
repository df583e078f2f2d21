-- with: star
SELECT * FROM fact_shots
