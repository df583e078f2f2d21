-- with: payloads
SELECT match_id, tournament_name, round_name, home_team, away_team, fetched_at FROM flat_matches
