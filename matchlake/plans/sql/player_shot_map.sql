-- with: star
SELECT s.shot_id, s.player_id, p.player_name, s.match_id, s.team_key, coalesce(s.xg, 0.0) AS xg, s.xgot,
  s.shot_minute, s.added_time, s.coord_x, s.coord_y, s.shot_type, s.situation, s.body_part, s.result,
  100 - s.coord_x AS pitch_x, s.coord_y AS pitch_y, coalesce(s.shot_type = 'goal', false) AS is_goal,
  greatest(300 * coalesce(s.xg, 0.0), 20.0) AS marker_size
FROM non_own s JOIN dim_player p ON p.player_id = s.player_id
