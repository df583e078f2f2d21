-- with: payloads
SELECT s.tournament_id::BIGINT AS tournament_id, s.season_id::BIGINT AS season_id, s.responses, s.failed, s.pages,
       k.cut_page, coalesce(i.ids, 0)::BIGINT AS ids, coalesce(i.distinct_ids, 0)::BIGINT AS distinct_ids
FROM (SELECT tournament_id, season_id, count(*)::BIGINT AS responses,
             count(*) FILTER (WHERE status <> 200)::BIGINT AS failed, count(DISTINCT page)::BIGINT AS pages
      FROM calendar_pages GROUP BY tournament_id, season_id) s
LEFT JOIN calendar_cut k ON k.tournament_id = s.tournament_id AND k.season_id = s.season_id
LEFT JOIN (SELECT tournament_id, season_id, count(*) AS ids, count(DISTINCT match_id) AS distinct_ids
           FROM calendar_ids GROUP BY tournament_id, season_id) i
  ON i.tournament_id = s.tournament_id AND i.season_id = s.season_id
