-- Trusted tables, dimensions and facts over the raw tables, for DuckDB.
-- Number rule: trimmed text read as a finite number; integers truncate toward zero.
WITH
trusted_matches AS (
  SELECT
    CASE WHEN isfinite(TRY_CAST(trim(id) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(id) AS DOUBLE)) AS BIGINT) END AS match_id,
    CASE WHEN strpos(tournament_name, ',') > 0
         THEN substr(tournament_name, 1, strpos(tournament_name, ',') - 1) ELSE tournament_name END AS tournament_name,
    coalesce(round_info_name, 'Group Stage') AS tournament_phase,
    home_team_name AS home_team,
    away_team_name AS away_team
  FROM raw_matches
),
typed_lineups AS (
  SELECT
    CASE WHEN isfinite(TRY_CAST(trim(player_id) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(player_id) AS DOUBLE)) AS BIGINT) END AS player_id,
    CASE WHEN isfinite(TRY_CAST(trim(match_id) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(match_id) AS DOUBLE)) AS BIGINT) END AS match_id,
    team_side, player_name, player_position,
    CASE WHEN isfinite(TRY_CAST(trim(statistics_minutes_played) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(statistics_minutes_played) AS DOUBLE)) AS INTEGER) END AS minutes_played,
    CASE WHEN isfinite(TRY_CAST(trim(statistics_goals) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(statistics_goals) AS DOUBLE)) AS INTEGER) END AS goals,
    CASE WHEN isfinite(TRY_CAST(trim(statistics_assists) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(statistics_assists) AS DOUBLE)) AS INTEGER) END AS assists
  FROM raw_lineups
),
trusted_lineups AS (
  SELECT player_id, match_id, team_side, player_name,
    CASE coalesce(player_position, 'unknown')
      WHEN 'G' THEN 'Goalkeeper' WHEN 'D' THEN 'Defender' WHEN 'M' THEN 'Midfielder' WHEN 'F' THEN 'Forward'
      ELSE coalesce(player_position, 'unknown') END AS player_position,
    minutes_played, coalesce(goals, 0) AS goals, coalesce(assists, 0) AS assists
  FROM typed_lineups
  WHERE player_id IS NOT NULL AND match_id IS NOT NULL AND minutes_played IS NOT NULL
),
typed_shots AS (
  SELECT
    CASE WHEN isfinite(TRY_CAST(trim(id) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(id) AS DOUBLE)) AS BIGINT) END AS shot_id,
    CASE WHEN isfinite(TRY_CAST(trim(match_id) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(match_id) AS DOUBLE)) AS BIGINT) END AS match_id,
    CASE WHEN isfinite(TRY_CAST(trim(player_id) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(player_id) AS DOUBLE)) AS BIGINT) END AS player_id,
    player_name,
    CASE WHEN isfinite(TRY_CAST(trim(xg) AS DOUBLE)) THEN TRY_CAST(trim(xg) AS DOUBLE) END AS xg,
    CASE WHEN isfinite(TRY_CAST(trim(xgot) AS DOUBLE)) THEN TRY_CAST(trim(xgot) AS DOUBLE) END AS xgot,
    CASE WHEN isfinite(TRY_CAST(trim(time_minute) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(time_minute) AS DOUBLE)) AS INTEGER) END AS shot_minute,
    CASE WHEN isfinite(TRY_CAST(trim(added_time) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(added_time) AS DOUBLE)) AS INTEGER) END AS added_time,
    CASE WHEN isfinite(TRY_CAST(trim(player_coordinates_x) AS DOUBLE)) THEN TRY_CAST(trim(player_coordinates_x) AS DOUBLE) END AS coord_x,
    CASE WHEN isfinite(TRY_CAST(trim(player_coordinates_y) AS DOUBLE)) THEN TRY_CAST(trim(player_coordinates_y) AS DOUBLE) END AS coord_y,
    shot_type, situation, body_part, goal_type AS result
  FROM raw_shotmap
),
trusted_shots AS (
  SELECT * FROM (
    SELECT shot_id, match_id, player_id, player_name, xg, xgot, shot_minute, coalesce(added_time, 0) AS added_time,
           coord_x, coord_y, shot_type, situation, body_part, coalesce(result, 'no-goal') AS result
    FROM typed_shots
    WHERE shot_id IS NOT NULL AND match_id IS NOT NULL AND player_id IS NOT NULL
      AND coord_x IS NOT NULL AND coord_y IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY shot_id ORDER BY
    match_id NULLS LAST, player_id NULLS LAST, player_name NULLS LAST, xg NULLS LAST, xgot NULLS LAST,
    shot_minute NULLS LAST, added_time NULLS LAST, coord_x NULLS LAST, coord_y NULLS LAST,
    shot_type NULLS LAST, situation NULLS LAST, body_part NULLS LAST, result NULLS LAST) = 1
),
typed_ages AS (
  SELECT
    CASE WHEN isfinite(TRY_CAST(trim(player_id) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(player_id) AS DOUBLE)) AS BIGINT) END AS player_id,
    CASE WHEN isfinite(TRY_CAST(trim(age) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(age) AS DOUBLE)) AS INTEGER) END AS age
  FROM raw_players_age
),
trusted_ages AS (
  SELECT player_id, age FROM typed_ages
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY age NULLS LAST) = 1
),
trusted_teams AS (
  SELECT CASE WHEN isfinite(TRY_CAST(trim(team_key) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(team_key) AS DOUBLE)) AS BIGINT) END AS team_key,
         team_code, team_name, continent
  FROM national_teams
),
dim_match AS (SELECT match_id, tournament_phase, home_team, away_team FROM trusted_matches),
dim_national_teams AS (SELECT team_key, team_code, team_name, continent FROM trusted_teams),
dim_player AS (
  SELECT player_id, player_name, player_position, age FROM (
    SELECT l.player_id, l.player_name, l.player_position, a.age
    FROM trusted_lineups l LEFT JOIN trusted_ages a ON l.player_id = a.player_id)
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY player_name NULLS LAST, player_position NULLS LAST, age NULLS LAST) = 1
),
lineup_teams AS (
  SELECT l.player_id, l.match_id, l.team_side, l.minutes_played, l.goals, l.assists, t.team_key
  FROM trusted_lineups l
  JOIN trusted_matches m ON l.match_id = m.match_id
  JOIN trusted_teams t ON t.team_name = CASE WHEN l.team_side = 'home' THEN m.home_team
                                             WHEN l.team_side = 'away' THEN m.away_team END
),
fact_player_match AS (
  SELECT row_number() OVER (ORDER BY player_id, match_id, team_key, minutes_played, goals, assists) AS player_match_key,
         player_id, team_key, match_id, minutes_played, goals, assists
  FROM lineup_teams
),
fact_shots AS (
  SELECT s.shot_id, s.player_id, s.match_id, lt.team_key, s.xg, s.xgot, s.shot_minute, s.added_time,
         s.coord_x, s.coord_y, s.shot_type, s.situation, s.body_part, s.result
  FROM trusted_shots s JOIN lineup_teams lt ON s.player_id = lt.player_id AND s.match_id = lt.match_id
),
non_own AS (SELECT * FROM fact_shots WHERE result IS DISTINCT FROM 'own'),
first_team AS (
  SELECT player_id, arg_min(team_key, player_match_key) AS team_key FROM fact_player_match GROUP BY player_id
)
