-- with: star
SELECT s.shot_id, s.player_id, s.match_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM trusted_lineups l WHERE l.player_id = s.player_id AND l.match_id = s.match_id) THEN 'no_lineup'
       WHEN NOT EXISTS (SELECT 1 FROM trusted_matches m WHERE m.match_id = s.match_id) THEN 'no_match'
       WHEN NOT EXISTS (SELECT 1 FROM trusted_lineups l WHERE l.player_id = s.player_id AND l.match_id = s.match_id
                        AND l.team_side IN ('home', 'away')) THEN 'bad_side'
       ELSE 'unknown_team' END AS reason
FROM trusted_shots s
WHERE s.shot_id NOT IN (SELECT shot_id FROM fact_shots)
