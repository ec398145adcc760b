-- Fixtures whose newest entry has not started.
WITH e AS (SELECT path, modified, unnest(response) AS f FROM catalog_pages),
c AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY f.fixture.id ORDER BY modified DESC, path DESC) = 1)
SELECT f.fixture.id AS id, f.fixture.date AS date, f.league.id AS league_id, f.league.round AS round,
       f.teams.home.name AS home_team, f.teams.away.name AS away_team
FROM c WHERE f.fixture.status.short = 'NS'
