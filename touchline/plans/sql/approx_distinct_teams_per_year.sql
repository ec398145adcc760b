-- Exact number of distinct teams per calendar year.
WITH s AS (SELECT year(date) AS year, home_team AS team FROM match_results WHERE date IS NOT NULL
           UNION ALL SELECT year(date), away_team FROM match_results WHERE date IS NOT NULL)
SELECT CAST(year AS INT) AS year, COUNT(DISTINCT team) AS teams FROM s GROUP BY 1
