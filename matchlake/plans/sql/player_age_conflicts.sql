-- with: star
SELECT player_id, min(age) AS min_age, max(age) AS max_age, count(DISTINCT age)::BIGINT AS ages,
  count(*)::BIGINT AS n_rows
FROM typed_ages WHERE player_id IS NOT NULL AND age IS NOT NULL
GROUP BY player_id HAVING count(DISTINCT age) > 1
