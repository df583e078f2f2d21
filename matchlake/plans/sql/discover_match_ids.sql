-- with: payloads
SELECT tournament_id, season_id, page, match_id FROM calendar_ids
