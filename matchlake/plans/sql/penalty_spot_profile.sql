-- with: star
SELECT 'mean' AS stat, avg(coord_x) AS coord_x, avg(coord_y) AS coord_y FROM fact_shots WHERE result = 'penalty'
UNION ALL SELECT 'std', stddev_samp(coord_x), stddev_samp(coord_y) FROM fact_shots WHERE result = 'penalty'
UNION ALL SELECT 'min', min(coord_x), min(coord_y) FROM fact_shots WHERE result = 'penalty'
UNION ALL SELECT 'max', max(coord_x), max(coord_y) FROM fact_shots WHERE result = 'penalty'
