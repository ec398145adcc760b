-- One record per fixture listed in each fetched page.
WITH e AS (SELECT path, unnest(response) AS f FROM catalog_pages)
SELECT path, f.fixture.id AS id, f.fixture.date AS date, f.league.round AS round,
       f.teams.home.name AS home_team, f.teams.away.name AS away_team, f.goals AS score
FROM e
