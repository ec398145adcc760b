-- Final live totals of a replay: the wide statistics at each match's last populated minute.
WITH k AS (
  SELECT *, CAST(regexp_extract(path, 'fixture_(\d+)/', 1) AS BIGINT) AS fixture_id,
         CAST(regexp_extract(path, 'match_minute_(\d+)\.json', 1) AS INT) AS minute
  FROM stat_polls),
l AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC) = 1),
kept AS (SELECT * FROM l WHERE minute BETWEEN 1 AND 100),
pop AS (SELECT * FROM kept WHERE len(response) > 0),
sides AS (
  SELECT fixture_id, minute, generate_subscripts(response, 1) - 1 AS side, unnest(response) AS s FROM pop),
ent AS (
  SELECT fixture_id, minute, side, s.team.id AS team_id,
         generate_subscripts(s.statistics, 1) AS pos, unnest(s.statistics) AS e
  FROM sides WHERE side < 2),
st AS (
  SELECT fixture_id, minute, side, team_id, pos, e.type AS stat, e.value AS raw_value,
         COALESCE(TRY_CAST(split_part(e.value, '%', 1) AS BIGINT), 0) AS value
  FROM ent WHERE e.type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fixture_id, minute, side, e.type ORDER BY pos DESC) = 1),
wide AS (SELECT fixture_id, minute,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Shots on Goal'), 0) AS home_shots_on_goal,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Shots off Goal'), 0) AS home_shots_off_goal,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Total Shots'), 0) AS home_total_shots,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Blocked Shots'), 0) AS home_blocked_shots,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Shots insidebox'), 0) AS home_shots_insidebox,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Shots outsidebox'), 0) AS home_shots_outsidebox,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Fouls'), 0) AS home_fouls,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Corner Kicks'), 0) AS home_corner_kicks,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Offsides'), 0) AS home_offsides,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Ball Possession'), 0) AS home_ball_possession,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Yellow Cards'), 0) AS home_yellow_cards,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Red Cards'), 0) AS home_red_cards,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Goalkeeper Saves'), 0) AS home_goalkeeper_saves,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Total passes'), 0) AS home_total_passes,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Passes accurate'), 0) AS home_passes_accurate,
       COALESCE(MAX(value) FILTER (WHERE side = 0 AND stat = 'Passes %'), 0) AS home_passes_pct,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Shots on Goal'), 0) AS away_shots_on_goal,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Shots off Goal'), 0) AS away_shots_off_goal,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Total Shots'), 0) AS away_total_shots,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Blocked Shots'), 0) AS away_blocked_shots,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Shots insidebox'), 0) AS away_shots_insidebox,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Shots outsidebox'), 0) AS away_shots_outsidebox,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Fouls'), 0) AS away_fouls,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Corner Kicks'), 0) AS away_corner_kicks,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Offsides'), 0) AS away_offsides,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Ball Possession'), 0) AS away_ball_possession,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Yellow Cards'), 0) AS away_yellow_cards,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Red Cards'), 0) AS away_red_cards,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Goalkeeper Saves'), 0) AS away_goalkeeper_saves,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Total passes'), 0) AS away_total_passes,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Passes accurate'), 0) AS away_passes_accurate,
       COALESCE(MAX(value) FILTER (WHERE side = 1 AND stat = 'Passes %'), 0) AS away_passes_pct
FROM pop LEFT JOIN st USING (fixture_id, minute) GROUP BY 1, 2)
SELECT w.fixture_id, CAST(c.n AS BIGINT) AS seq, w.* EXCLUDE (fixture_id)
FROM wide w JOIN (SELECT fixture_id, COUNT(*) AS n, MAX(minute) AS last FROM pop GROUP BY 1) c
  ON w.fixture_id = c.fixture_id AND w.minute = c.last
