-- Parsed response logs and the calendar cut-off, for DuckDB.
WITH
calendar AS (
  SELECT tournament_id, season_id, page, status, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj
  FROM calendar_pages
),
calendar_page_flags AS (
  SELECT tournament_id, season_id, page,
         bool_or(status <> 200 OR NOT is_obj
                 OR coalesce(CASE WHEN is_obj THEN json_array_length(json_extract(body, '$.events')) END, 0) = 0) AS bad
  FROM calendar GROUP BY tournament_id, season_id, page
),
calendar_cut AS (
  SELECT tournament_id, season_id,
         least(min(page) FILTER (WHERE bad), min(expected) FILTER (WHERE page > expected))::INTEGER AS cut_page
  FROM (SELECT *, row_number() OVER (PARTITION BY tournament_id, season_id ORDER BY page) - 1 AS expected
        FROM calendar_page_flags)
  GROUP BY tournament_id, season_id
),
calendar_ids AS (
  SELECT c.tournament_id::BIGINT AS tournament_id, c.season_id::BIGINT AS season_id, c.page::INTEGER AS page,
         TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS match_id
  FROM calendar c JOIN calendar_cut k ON k.tournament_id = c.tournament_id AND k.season_id = c.season_id,
       unnest(CASE WHEN c.is_obj AND c.status = 200 AND (k.cut_page IS NULL OR c.page < k.cut_page)
                   THEN json_extract(c.body, '$.events[*]') END) AS t(e)
),
match_good AS (
  SELECT * FROM match_payloads
  WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
),
flat_matches AS (
  SELECT TRY_CAST(json_extract_string(body, '$.event.id') AS BIGINT) AS match_id,
         json_extract_string(body, '$.event.tournament.name') AS tournament_name,
         json_extract_string(body, '$.event.roundInfo.name') AS round_name,
         json_extract_string(body, '$.event.homeTeam.name') AS home_team,
         json_extract_string(body, '$.event.awayTeam.name') AS away_team,
         fetched_at
  FROM match_good WHERE json_type(body, '$.event') = 'OBJECT'
)
