-- with: star
SELECT tournament_name, rank::INTEGER AS rank, player_id, player_name, goals FROM (
  SELECT g.tournament_name, g.player_id, p.player_name, g.goals,
         row_number() OVER (PARTITION BY g.tournament_name ORDER BY g.goals DESC, g.player_id) AS rank
  FROM (SELECT m.tournament_name, s.player_id, count(*)::BIGINT AS goals
        FROM non_own s
        JOIN (SELECT match_id, min(tournament_name) AS tournament_name FROM trusted_matches GROUP BY match_id) m
          ON m.match_id = s.match_id
        WHERE s.shot_type = 'goal' AND m.tournament_name IS NOT NULL
        GROUP BY m.tournament_name, s.player_id) g
  JOIN dim_player p ON p.player_id = g.player_id)
WHERE rank <= 10
