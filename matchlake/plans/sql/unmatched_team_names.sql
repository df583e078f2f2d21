-- with: star
SELECT team_name, count(*)::BIGINT AS match_rows FROM (
  SELECT DISTINCT rid, team_name FROM (
    SELECT row_number() OVER () AS rid, home_team, away_team FROM trusted_matches) r,
    LATERAL (SELECT home_team AS team_name UNION ALL SELECT away_team) n
  WHERE team_name IS NOT NULL)
WHERE team_name NOT IN (SELECT team_name FROM national_teams WHERE team_name IS NOT NULL)
GROUP BY team_name
