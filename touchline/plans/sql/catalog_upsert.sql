-- One row per fixture id from the newest page listing it.
WITH e AS (SELECT path, modified, unnest(response) AS f FROM catalog_pages),
c AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY f.fixture.id ORDER BY modified DESC, path DESC) = 1)
SELECT f.fixture.id AS id, f.fixture.date AS date, f.league.round AS round, f.league.id AS league_id,
       f.league.season AS season, f.teams.home.id AS home_team_id, f.teams.home.name AS home_team,
       f.teams.away.id AS away_team_id, f.teams.away.name AS away_team, f.goals.home AS home_goals,
       f.goals.away AS away_goals, f.fixture.status.short AS status, modified AS fetched
FROM c
