-- Kept messages reporting new yellow or red cards, per side.
WITH m AS (
  SELECT topic, "offset", timestamp, value,
         CAST(regexp_extract(topic, '^fixture_(\d+)$', 1) AS BIGINT) AS fixture_id,
         CAST(floor(epoch(timestamp)) AS BIGINT) AS sec
  FROM stat_messages WHERE json_valid(value)),
j AS (
  SELECT *, TRY_CAST(json_extract(value, '$.minute') AS INT) AS minute,
         json_extract(value, '$.statistics') AS st
  FROM m),
k AS (SELECT * FROM j WHERE json_type(st) = 'ARRAY' AND json_array_length(st) > 0),
sd AS (
  SELECT fixture_id, "offset", generate_subscripts(s, 1) - 1 AS side, unnest(s) AS x
  FROM (SELECT fixture_id, "offset",
               from_json(st, '[{"statistics": [{"type": "VARCHAR", "value": "VARCHAR"}]}]') AS s FROM k)),
en AS (
  SELECT fixture_id, "offset", side, generate_subscripts(x.statistics, 1) AS pos, unnest(x.statistics) AS e
  FROM sd WHERE side < 2),
lv AS (
  SELECT fixture_id, "offset", side, e.type AS stat,
         COALESCE(TRY_CAST(split_part(e.value, '%', 1) AS BIGINT), 0) AS v
  FROM en WHERE e.type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fixture_id, "offset", side, e.type ORDER BY pos DESC) = 1),
wv AS (
  SELECT fixture_id, "offset",
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Shots on Goal'), 0) AS home_shots_on_goal,
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Shots off Goal'), 0) AS home_shots_off_goal,
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Total Shots'), 0) AS home_total_shots,
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Blocked Shots'), 0) AS home_blocked_shots,
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Shots insidebox'), 0) AS home_shots_insidebox,
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Shots outsidebox'), 0) AS home_shots_outsidebox,
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Fouls'), 0) AS home_fouls,
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Corner Kicks'), 0) AS home_corner_kicks,
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Offsides'), 0) AS home_offsides,
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Ball Possession'), 0) AS home_ball_possession,
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Yellow Cards'), 0) AS home_yellow_cards,
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Red Cards'), 0) AS home_red_cards,
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Goalkeeper Saves'), 0) AS home_goalkeeper_saves,
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Total passes'), 0) AS home_total_passes,
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Passes accurate'), 0) AS home_passes_accurate,
         COALESCE(MAX(v) FILTER (WHERE side = 0 AND stat = 'Passes %'), 0) AS home_passes_pct,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Shots on Goal'), 0) AS away_shots_on_goal,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Shots off Goal'), 0) AS away_shots_off_goal,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Total Shots'), 0) AS away_total_shots,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Blocked Shots'), 0) AS away_blocked_shots,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Shots insidebox'), 0) AS away_shots_insidebox,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Shots outsidebox'), 0) AS away_shots_outsidebox,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Fouls'), 0) AS away_fouls,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Corner Kicks'), 0) AS away_corner_kicks,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Offsides'), 0) AS away_offsides,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Ball Possession'), 0) AS away_ball_possession,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Yellow Cards'), 0) AS away_yellow_cards,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Red Cards'), 0) AS away_red_cards,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Goalkeeper Saves'), 0) AS away_goalkeeper_saves,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Total passes'), 0) AS away_total_passes,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Passes accurate'), 0) AS away_passes_accurate,
         COALESCE(MAX(v) FILTER (WHERE side = 1 AND stat = 'Passes %'), 0) AS away_passes_pct
  FROM lv GROUP BY 1, 2),
w AS (SELECT k.fixture_id, k."offset", k.timestamp, k.sec, k.minute, COALESCE(wv.home_shots_on_goal, 0) AS home_shots_on_goal, COALESCE(wv.home_shots_off_goal, 0) AS home_shots_off_goal, COALESCE(wv.home_total_shots, 0) AS home_total_shots, COALESCE(wv.home_blocked_shots, 0) AS home_blocked_shots, COALESCE(wv.home_shots_insidebox, 0) AS home_shots_insidebox, COALESCE(wv.home_shots_outsidebox, 0) AS home_shots_outsidebox, COALESCE(wv.home_fouls, 0) AS home_fouls, COALESCE(wv.home_corner_kicks, 0) AS home_corner_kicks, COALESCE(wv.home_offsides, 0) AS home_offsides, COALESCE(wv.home_ball_possession, 0) AS home_ball_possession, COALESCE(wv.home_yellow_cards, 0) AS home_yellow_cards, COALESCE(wv.home_red_cards, 0) AS home_red_cards, COALESCE(wv.home_goalkeeper_saves, 0) AS home_goalkeeper_saves, COALESCE(wv.home_total_passes, 0) AS home_total_passes, COALESCE(wv.home_passes_accurate, 0) AS home_passes_accurate, COALESCE(wv.home_passes_pct, 0) AS home_passes_pct, COALESCE(wv.away_shots_on_goal, 0) AS away_shots_on_goal, COALESCE(wv.away_shots_off_goal, 0) AS away_shots_off_goal, COALESCE(wv.away_total_shots, 0) AS away_total_shots, COALESCE(wv.away_blocked_shots, 0) AS away_blocked_shots, COALESCE(wv.away_shots_insidebox, 0) AS away_shots_insidebox, COALESCE(wv.away_shots_outsidebox, 0) AS away_shots_outsidebox, COALESCE(wv.away_fouls, 0) AS away_fouls, COALESCE(wv.away_corner_kicks, 0) AS away_corner_kicks, COALESCE(wv.away_offsides, 0) AS away_offsides, COALESCE(wv.away_ball_possession, 0) AS away_ball_possession, COALESCE(wv.away_yellow_cards, 0) AS away_yellow_cards, COALESCE(wv.away_red_cards, 0) AS away_red_cards, COALESCE(wv.away_goalkeeper_saves, 0) AS away_goalkeeper_saves, COALESCE(wv.away_total_passes, 0) AS away_total_passes, COALESCE(wv.away_passes_accurate, 0) AS away_passes_accurate, COALESCE(wv.away_passes_pct, 0) AS away_passes_pct
      FROM k LEFT JOIN wv USING (fixture_id, "offset")),
c AS (SELECT fixture_id, "offset", minute, 'Home' AS side, 'Yellow Cards' AS card, home_yellow_cards AS value FROM w
      UNION ALL SELECT fixture_id, "offset", minute, 'Home', 'Red Cards', home_red_cards FROM w
      UNION ALL SELECT fixture_id, "offset", minute, 'Away', 'Yellow Cards', away_yellow_cards FROM w
      UNION ALL SELECT fixture_id, "offset", minute, 'Away', 'Red Cards', away_red_cards FROM w)
SELECT * FROM c WHERE value > 0
