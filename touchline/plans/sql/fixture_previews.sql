-- Form in the five latest earlier league matches of each club, and all earlier meetings.
WITH e AS (SELECT path, modified, unnest(response) AS f FROM catalog_pages),
c AS (SELECT f.fixture.id AS id, f.fixture.timestamp AS ts, f.fixture.date AS date, f.league.id AS league_id, f.teams.home.id AS h, f.teams.away.id AS a,
             f.teams.home.name AS home_team, f.teams.away.name AS away_team, f.goals.home AS hg, f.goals.away AS ag
      FROM e QUALIFY row_number() OVER (PARTITION BY f.fixture.id ORDER BY modified DESC, path DESC) = 1),
p AS (SELECT * FROM c WHERE hg IS NOT NULL AND ag IS NOT NULL),
s AS (SELECT id, ts, league_id, h AS club, CASE WHEN hg > ag THEN 3 WHEN hg = ag THEN 1 ELSE 0 END AS pts FROM p
      UNION ALL SELECT id, ts, league_id, a, CASE WHEN ag > hg THEN 3 WHEN hg = ag THEN 1 ELSE 0 END FROM p),
x AS (SELECT c.id, s.club, s.pts FROM c JOIN s ON s.league_id = c.league_id AND s.club IN (c.h, c.a) AND s.ts < c.ts
      QUALIFY row_number() OVER (PARTITION BY c.id, s.club ORDER BY s.ts DESC, s.id DESC) <= 5),
g AS (SELECT id, club, COUNT(*) AS n, CAST(SUM(pts) AS BIGINT) AS pts FROM x GROUP BY 1, 2),
m AS (SELECT c.id, COUNT(*) AS n, COUNT(*) FILTER (CASE WHEN p.hg > p.ag THEN p.h WHEN p.hg < p.ag THEN p.a END = c.h) AS hw,
             COUNT(*) FILTER (CASE WHEN p.hg > p.ag THEN p.h WHEN p.hg < p.ag THEN p.a END = c.a) AS aw
      FROM c JOIN p ON p.ts < c.ts AND ((p.h = c.h AND p.a = c.a) OR (p.h = c.a AND p.a = c.h)) GROUP BY 1)
SELECT c.id, c.date, c.league_id, c.home_team, c.away_team, COALESCE(gh.n, 0) AS home_matches, COALESCE(gh.pts, 0) AS home_points,
       COALESCE(ga.n, 0) AS away_matches, COALESCE(ga.pts, 0) AS away_points, COALESCE(m.n, 0) AS meetings,
       COALESCE(m.hw, 0) AS home_wins, COALESCE(m.aw, 0) AS away_wins
FROM c LEFT JOIN g AS gh ON gh.id = c.id AND gh.club = c.h LEFT JOIN g AS ga ON ga.id = c.id AND ga.club = c.a LEFT JOIN m ON m.id = c.id
