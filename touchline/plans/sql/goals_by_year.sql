-- Matches, goals and goals per match per calendar year over played rows.
WITH p AS (SELECT * FROM match_results WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT CAST(year(date) AS INT) AS year, COUNT(*) AS matches,
       CAST(SUM(home_score + away_score) AS BIGINT) AS goals,
       SUM(home_score + away_score) / COUNT(*) AS goals_per_match
FROM p GROUP BY 1
