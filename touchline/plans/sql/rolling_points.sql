-- Matches and points per team over the 365 days up to each match day.
WITH p AS (SELECT * FROM match_results WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL),
s AS (SELECT home_team AS team, away_team AS opponent, home_score AS gf, away_score AS ga, date, tournament FROM p UNION ALL SELECT away_team, home_team, away_score, home_score, date, tournament FROM p),
d AS (SELECT team, date, COUNT(*) AS n,
             SUM(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS pts
      FROM s GROUP BY 1, 2)
SELECT a.team, a.date, CAST(SUM(b.n) AS BIGINT) AS matches, CAST(SUM(b.pts) AS BIGINT) AS points
FROM d a JOIN d b ON a.team = b.team AND b.date BETWEEN a.date - INTERVAL 364 DAY AND a.date
GROUP BY 1, 2
