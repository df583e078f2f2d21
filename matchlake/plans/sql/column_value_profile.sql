-- with: star
SELECT 'shots' AS table_name, 'result' AS column_name, result AS value, count(*)::BIGINT AS n_rows FROM trusted_shots GROUP BY result
UNION ALL SELECT 'shots', 'situation', situation, count(*) FROM trusted_shots GROUP BY situation
UNION ALL SELECT 'shots', 'shot_type', shot_type, count(*) FROM trusted_shots GROUP BY shot_type
UNION ALL SELECT 'shots', 'body_part', body_part, count(*) FROM trusted_shots GROUP BY body_part
UNION ALL SELECT 'shots', 'shot_minute', CAST(shot_minute AS VARCHAR), count(*) FROM trusted_shots GROUP BY shot_minute
UNION ALL SELECT 'shots', 'added_time', CAST(added_time AS VARCHAR), count(*) FROM trusted_shots GROUP BY added_time
UNION ALL SELECT 'lineups', 'position_raw', player_position, count(*) FROM raw_lineups GROUP BY player_position
UNION ALL SELECT 'lineups', 'position_decoded', player_position, count(*) FROM trusted_lineups GROUP BY player_position
UNION ALL SELECT 'matches', 'phase_raw', round_info_name, count(*) FROM raw_matches GROUP BY round_info_name
