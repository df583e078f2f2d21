-- with: star
, fixtures AS (
  SELECT match_id, tournament_phase, home_team, away_team FROM dim_match WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id
    ORDER BY home_team NULLS LAST, away_team NULLS LAST, tournament_phase NULLS LAST) = 1
),
side_names AS (
  SELECT match_id, 'home' AS side, home_team AS team_name FROM fixtures
  UNION ALL SELECT match_id, 'away', away_team FROM fixtures
),
key_sides AS (
  SELECT n.match_id, t.team_key, min(n.side) AS lo, max(n.side) AS hi
  FROM side_names n JOIN trusted_teams t ON t.team_name = n.team_name
  GROUP BY n.match_id, t.team_key
),
status AS (
  SELECT match_id, bool_or(hi = 'home') AND bool_or(lo = 'away') AND NOT bool_or(lo <> hi) AS resolved
  FROM key_sides GROUP BY match_id
),
credited AS (
  SELECT f.match_id, f.shot_id,
    CASE WHEN f.result = 'own' THEN CASE k.lo WHEN 'home' THEN 'away' ELSE 'home' END ELSE k.lo END AS side
  FROM fact_shots f JOIN key_sides k ON k.match_id = f.match_id AND k.team_key = f.team_key AND k.lo = k.hi
  WHERE f.shot_type = 'goal'
),
scores AS (
  SELECT match_id,
    count(DISTINCT shot_id) FILTER (WHERE side = 'home') AS hg,
    count(DISTINCT shot_id) FILTER (WHERE side = 'away') AS ag
  FROM credited GROUP BY match_id
)
SELECT fx.match_id, fx.tournament_phase, fx.home_team, fx.away_team,
  (CASE WHEN st.resolved THEN coalesce(sc.hg, 0) END)::BIGINT AS home_goals,
  (CASE WHEN st.resolved THEN coalesce(sc.ag, 0) END)::BIGINT AS away_goals,
  CASE WHEN st.resolved THEN
    CASE WHEN coalesce(sc.hg, 0) > coalesce(sc.ag, 0) THEN 'home'
         WHEN coalesce(sc.hg, 0) < coalesce(sc.ag, 0) THEN 'away' ELSE 'draw' END END AS outcome
FROM fixtures fx
LEFT JOIN status st ON st.match_id = fx.match_id
LEFT JOIN scores sc ON sc.match_id = fx.match_id
