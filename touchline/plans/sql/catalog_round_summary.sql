-- Listed and played fixtures and goals per league, season and round.
WITH e AS (SELECT path, modified, unnest(response) AS f FROM catalog_pages),
c AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY f.fixture.id ORDER BY modified DESC, path DESC) = 1)
SELECT f.league.id AS league_id, f.league.season AS season, f.league.round AS round, COUNT(*) AS fixtures,
       CAST(COUNT(*) FILTER (WHERE f.goals.home IS NOT NULL AND f.goals.away IS NOT NULL) AS BIGINT) AS played,
       CAST(COALESCE(SUM(f.goals.home + f.goals.away), 0) AS BIGINT) AS goals
FROM c GROUP BY 1, 2, 3
