-- Final scores making up at least one percent of all scored rows, exact counts.
WITH s AS (SELECT * FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT home_score, away_score, COUNT(*) AS matches
FROM s GROUP BY 1, 2 HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM s)
