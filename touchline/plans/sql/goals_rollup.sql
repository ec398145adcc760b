-- Matches and goals per tournament and year, tournament subtotals and a grand total.
WITH p AS (SELECT * FROM match_results WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL),
t AS (SELECT tournament, CAST(year(date) AS INT) AS year, home_score + away_score AS g
      FROM p WHERE tournament IS NOT NULL)
SELECT 2 AS level, tournament, year, COUNT(*) AS matches, CAST(SUM(g) AS BIGINT) AS goals FROM t GROUP BY 2, 3
UNION ALL SELECT 1, tournament, NULL, COUNT(*), CAST(SUM(g) AS BIGINT) FROM t GROUP BY 2
UNION ALL SELECT 0, NULL, NULL, COUNT(*), CAST(COALESCE(SUM(g), 0) AS BIGINT) FROM t
