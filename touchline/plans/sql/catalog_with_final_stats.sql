-- Newest catalog entry of each fixture beside its final polled shots and possession.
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
lastm AS (SELECT fixture_id, MAX(minute) AS minute FROM pop GROUP BY 1),
fin AS (SELECT st.* FROM st JOIN lastm USING (fixture_id, minute)),
e AS (SELECT path, modified, unnest(response) AS f FROM catalog_pages),
c AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY f.fixture.id ORDER BY modified DESC, path DESC) = 1),
w AS (SELECT fixture_id AS id,
             MAX(value) FILTER (WHERE stat = 'Total Shots' AND side = 0) AS home_shots,
             MAX(value) FILTER (WHERE stat = 'Total Shots' AND side = 1) AS away_shots,
             MAX(value) FILTER (WHERE stat = 'Ball Possession' AND side = 0) AS home_possession,
             MAX(value) FILTER (WHERE stat = 'Ball Possession' AND side = 1) AS away_possession
      FROM fin GROUP BY 1)
SELECT f.fixture.id AS id, f.league.round AS round, f.teams.home.name AS home_team, f.teams.away.name AS away_team,
       f.goals.home AS home_goals, f.goals.away AS away_goals,
       home_shots, away_shots, home_possession, away_possession
FROM c JOIN w ON f.fixture.id = w.id
