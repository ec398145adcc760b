-- A row wherever a fixture's listed values differ from those of the listing before.
WITH e AS (SELECT path, modified, unnest(response) AS f FROM catalog_pages),
l AS (SELECT f.fixture.id AS id, f.fixture.date AS date, f.league.round AS round, f.fixture.status.short AS status,
             f.goals.home AS home_goals, f.goals.away AS away_goals, modified
      FROM e QUALIFY row_number() OVER (PARTITION BY f.fixture.id, modified ORDER BY path DESC) = 1),
s AS (SELECT * FROM l WINDOW w AS (PARTITION BY id ORDER BY modified)
      QUALIFY lag(id) OVER w IS NULL OR lag(date) OVER w IS DISTINCT FROM date OR lag(round) OVER w IS DISTINCT FROM round
             OR lag(status) OVER w IS DISTINCT FROM status OR lag(home_goals) OVER w IS DISTINCT FROM home_goals
             OR lag(away_goals) OVER w IS DISTINCT FROM away_goals)
SELECT id, row_number() OVER v AS version, date, round, status, home_goals, away_goals, modified AS valid_from, lead(modified) OVER v AS valid_to
FROM s WINDOW v AS (PARTITION BY id ORDER BY modified)
