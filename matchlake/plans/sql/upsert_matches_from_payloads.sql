-- with: star, payloads
, latest AS (
  SELECT * FROM flat_matches WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, tournament_name NULLS LAST,
                                round_name NULLS LAST, home_team NULLS LAST, away_team NULLS LAST) = 1
)
SELECT * FROM trusted_matches WHERE match_id IS NULL OR match_id NOT IN (SELECT match_id FROM latest)
UNION ALL
SELECT match_id,
       CASE WHEN strpos(tournament_name, ',') > 0
            THEN substr(tournament_name, 1, strpos(tournament_name, ',') - 1) ELSE tournament_name END,
       coalesce(round_name, 'Group Stage'), home_team, away_team
FROM latest
