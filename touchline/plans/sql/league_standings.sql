-- League tables per league and season from the newest played entries.
WITH e AS (SELECT path, modified, unnest(response) AS f FROM catalog_pages),
c AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY f.fixture.id ORDER BY modified DESC, path DESC) = 1),
p AS (SELECT * FROM c WHERE f.goals.home IS NOT NULL AND f.goals.away IS NOT NULL),
s AS (SELECT f.league.id AS league_id, f.league.season AS season, f.teams.home.id AS team_id,
             f.goals.home AS gf, f.goals.away AS ga FROM p
      UNION ALL
      SELECT f.league.id, f.league.season, f.teams.away.id, f.goals.away, f.goals.home FROM p)
SELECT league_id, season, team_id, COUNT(*) AS played,
       CAST(SUM(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS BIGINT) AS won,
       CAST(SUM(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS BIGINT) AS drawn,
       CAST(SUM(CASE WHEN gf < ga THEN 1 ELSE 0 END) AS BIGINT) AS lost,
       CAST(SUM(gf) AS BIGINT) AS goals_for, CAST(SUM(ga) AS BIGINT) AS goals_against,
       CAST(3 * SUM(CASE WHEN gf > ga THEN 1 ELSE 0 END) + SUM(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS BIGINT) AS points
FROM s GROUP BY 1, 2, 3
