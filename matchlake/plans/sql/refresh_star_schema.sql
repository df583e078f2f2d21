-- with: star
SELECT 'trusted_matches' AS table_name, count(*)::BIGINT AS row_count FROM trusted_matches
UNION ALL SELECT 'trusted_lineups', count(*) FROM trusted_lineups
UNION ALL SELECT 'trusted_shots', count(*) FROM trusted_shots
UNION ALL SELECT 'trusted_ages', count(*) FROM trusted_ages
UNION ALL SELECT 'trusted_teams', count(*) FROM trusted_teams
UNION ALL SELECT 'dim_match', count(*) FROM dim_match
UNION ALL SELECT 'dim_national_teams', count(*) FROM dim_national_teams
UNION ALL SELECT 'dim_player', count(*) FROM dim_player
UNION ALL SELECT 'fact_player_match', count(*) FROM fact_player_match
UNION ALL SELECT 'fact_shots', count(*) FROM fact_shots
