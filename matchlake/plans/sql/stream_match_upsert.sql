-- with: payloads
SELECT match_id, tournament_name, round_name, home_team, away_team, fetched_at FROM flat_matches
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, tournament_name NULLS LAST,
                              round_name NULLS LAST, home_team NULLS LAST, away_team NULLS LAST) = 1
