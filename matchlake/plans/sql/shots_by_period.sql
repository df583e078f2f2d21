-- with: star
SELECT period_order::INTEGER AS period_order, (['0-10','11-20','21-30','31-40','41-45','45+','46-55','56-65','66-75','76-85','86-90','90+'])[period_order] AS period_time, shots, goals,
  (CASE WHEN (shots) > 0 THEN (((goals) * 100 // (shots)) + CASE WHEN 2 * ((goals) * 100 % (shots)) > (shots) OR (2 * ((goals) * 100 % (shots)) = (shots) AND ((goals) * 100 // (shots)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END) AS conversion_rate
FROM (SELECT period_order, count(*)::BIGINT AS shots, count(*) FILTER (WHERE shot_type = 'goal')::BIGINT AS goals
      FROM (SELECT CASE WHEN added_time = 0 THEN
    CASE WHEN shot_minute <= 10 THEN 1 WHEN shot_minute <= 20 THEN 2 WHEN shot_minute <= 30 THEN 3
         WHEN shot_minute <= 40 THEN 4 WHEN shot_minute <= 45 THEN 5 WHEN shot_minute <= 55 THEN 7
         WHEN shot_minute <= 65 THEN 8 WHEN shot_minute <= 75 THEN 9 WHEN shot_minute <= 85 THEN 10
         WHEN shot_minute <= 90 THEN 11 END
  WHEN added_time > 0 THEN CASE WHEN shot_minute = 45 THEN 6 WHEN shot_minute = 90 THEN 12 END END AS period_order, shot_type FROM fact_shots)
      WHERE period_order IS NOT NULL GROUP BY period_order)
ORDER BY period_order
