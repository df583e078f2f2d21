-- with: star
, sides AS (
  SELECT DISTINCT d.match_id, t.team_key
  FROM dim_match d JOIN dim_national_teams t ON t.team_name = d.home_team OR t.team_name = d.away_team
  WHERE d.match_id IS NOT NULL
),
played AS (SELECT team_key, count(*)::BIGINT AS matches FROM sides GROUP BY team_key),
against AS (
  SELECT sd.team_key, count(*) AS shots_against, count(*) FILTER (WHERE f.shot_type = 'goal') AS opp_goals,
         sum(f.xg) AS xg_against
  FROM sides sd JOIN non_own f ON f.match_id = sd.match_id AND f.team_key <> sd.team_key
  GROUP BY sd.team_key
),
own AS (
  SELECT sd.team_key, count(*) AS own_goals
  FROM sides sd JOIN fact_shots f ON f.match_id = sd.match_id AND f.team_key = sd.team_key AND f.result = 'own'
  GROUP BY sd.team_key
)
SELECT p.team_key, t.team_name, p.matches,
       coalesce(a.shots_against, 0)::BIGINT AS shots_against,
       (coalesce(a.opp_goals, 0) + coalesce(o.own_goals, 0))::BIGINT AS goals_against,
       coalesce(o.own_goals, 0)::BIGINT AS own_goals,
       coalesce(a.xg_against, 0.0) AS xg_against,
       coalesce(a.xg_against, 0.0) / p.matches AS xg_against_per_match
FROM played p
LEFT JOIN against a ON a.team_key = p.team_key
LEFT JOIN own o ON o.team_key = p.team_key
LEFT JOIN dim_national_teams t ON t.team_key = p.team_key
