-- with: star
SELECT match_id, team_key, shot_id, shot_minute, added_time, coalesce(xg, 0.0) AS xg,
  sum(coalesce(xg, 0.0)) OVER w AS cum_xg,
  sum(CASE WHEN shot_type = 'goal' THEN 1 ELSE 0 END) OVER w AS cum_goals
FROM non_own
WINDOW w AS (PARTITION BY match_id, team_key ORDER BY shot_minute NULLS LAST, added_time NULLS LAST, shot_id NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
