-- Counters falling from one populated poll to the next.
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
p AS (SELECT *, lag(value) OVER (PARTITION BY fixture_id, side, stat ORDER BY minute) AS previous
      FROM st WHERE stat NOT IN ('Ball Possession', 'Passes %'))
SELECT fixture_id, minute, CAST(side AS INT) AS side, stat, previous, value FROM p WHERE value < previous
