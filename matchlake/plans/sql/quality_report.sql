-- with: star
SELECT 'matches.duplicate_id' AS rule, (SELECT count(*) FROM (SELECT match_id FROM trusted_matches GROUP BY match_id HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'matches.null_id', count(*) FILTER (WHERE match_id IS NULL) FROM trusted_matches
UNION ALL SELECT 'matches.nonpositive_id', count(*) FILTER (WHERE match_id <= 0) FROM trusted_matches
UNION ALL SELECT 'matches.same_teams', count(*) FILTER (WHERE home_team = away_team) FROM trusted_matches
UNION ALL SELECT 'lineups.nonpositive_player_id', count(*) FILTER (WHERE player_id <= 0) FROM trusted_lineups
UNION ALL SELECT 'lineups.nonpositive_match_id', count(*) FILTER (WHERE match_id <= 0) FROM trusted_lineups
UNION ALL SELECT 'lineups.minutes_range', count(*) FILTER (WHERE minutes_played < 0 OR minutes_played > 130) FROM trusted_lineups
UNION ALL SELECT 'lineups.negative_goals', count(*) FILTER (WHERE goals < 0) FROM trusted_lineups
UNION ALL SELECT 'lineups.negative_assists', count(*) FILTER (WHERE assists < 0) FROM trusted_lineups
UNION ALL SELECT 'lineups.bad_side', count(*) FILTER (WHERE team_side NOT IN ('home', 'away')) FROM trusted_lineups
UNION ALL SELECT 'shots.null_shot_id', count(*) FILTER (WHERE shot_id IS NULL) FROM trusted_shots
UNION ALL SELECT 'shots.null_match_id', count(*) FILTER (WHERE match_id IS NULL) FROM trusted_shots
UNION ALL SELECT 'shots.null_player_id', count(*) FILTER (WHERE player_id IS NULL) FROM trusted_shots
UNION ALL SELECT 'shots.null_coordinate', count(*) FILTER (WHERE coord_x IS NULL OR coord_y IS NULL) FROM trusted_shots
UNION ALL SELECT 'shots.xg_range', count(*) FILTER (WHERE xg < 0 OR xg > 1) FROM trusted_shots
UNION ALL SELECT 'shots.xgot_range', count(*) FILTER (WHERE xgot < 0 OR xgot > 1) FROM trusted_shots
UNION ALL SELECT 'shots.coordinate_range', count(*) FILTER (WHERE coord_x < 0 OR coord_x > 100 OR coord_y < 0 OR coord_y > 100) FROM trusted_shots
UNION ALL SELECT 'shots.nonpositive_shot_id', count(*) FILTER (WHERE shot_id <= 0) FROM trusted_shots
UNION ALL SELECT 'shots.nonpositive_player_id', count(*) FILTER (WHERE player_id <= 0) FROM trusted_shots
UNION ALL SELECT 'shots.nonpositive_match_id', count(*) FILTER (WHERE match_id <= 0) FROM trusted_shots
UNION ALL SELECT 'ages.duplicate_player_id', (SELECT count(*) FROM (SELECT player_id FROM typed_ages GROUP BY player_id HAVING count(*) > 1))
UNION ALL SELECT 'ages.null_age', count(*) FILTER (WHERE age IS NULL) FROM trusted_ages
UNION ALL SELECT 'ages.null_player_id', count(*) FILTER (WHERE player_id IS NULL) FROM trusted_ages
UNION ALL SELECT 'ages.age_range', count(*) FILTER (WHERE age < 15 OR age > 60) FROM trusted_ages
UNION ALL SELECT 'ages.nonpositive_player_id', count(*) FILTER (WHERE player_id <= 0) FROM trusted_ages
UNION ALL SELECT 'dim_player.null_age', count(*) FILTER (WHERE age IS NULL) FROM dim_player
