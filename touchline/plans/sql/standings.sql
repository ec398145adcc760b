-- Points table per tournament, year and team over played rows.
WITH p AS (SELECT * FROM match_results WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL),
s AS (SELECT home_team AS team, away_team AS opponent, home_score AS gf, away_score AS ga, date, tournament FROM p UNION ALL SELECT away_team, home_team, away_score, home_score, date, tournament FROM p)
SELECT tournament, CAST(year(date) AS INT) AS season, team, COUNT(*) AS played,
       CAST(SUM(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS BIGINT) AS won,
       CAST(SUM(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS BIGINT) AS drawn,
       CAST(SUM(CASE WHEN gf < ga THEN 1 ELSE 0 END) AS BIGINT) AS lost,
       CAST(SUM(gf) AS BIGINT) AS goals_for, CAST(SUM(ga) AS BIGINT) AS goals_against,
       CAST(3 * SUM(CASE WHEN gf > ga THEN 1 ELSE 0 END) + SUM(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS BIGINT) AS points
FROM s WHERE tournament IS NOT NULL GROUP BY 1, 2, 3
