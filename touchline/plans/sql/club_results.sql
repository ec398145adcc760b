-- Finished matches of the newest fixture lists in the columns of the results table.
WITH e AS (SELECT path, modified, unnest(response) AS f FROM catalog_pages),
c AS (SELECT f FROM e QUALIFY row_number() OVER (PARTITION BY f.fixture.id ORDER BY modified DESC, path DESC) = 1)
SELECT f.fixture.id AS id, CAST(split_part(f.fixture.date, 'T', 1) AS DATE) AS date, f.teams.home.name AS home_team,
       f.teams.away.name AS away_team, f.goals.home AS home_score, f.goals.away AS away_score, f.league.name AS tournament,
       CAST(NULL AS VARCHAR) AS city, f.league.country AS country, FALSE AS neutral
FROM c WHERE f.fixture.status.short IN ('FT', 'AET', 'PEN') AND f.goals.home IS NOT NULL AND f.goals.away IS NOT NULL
