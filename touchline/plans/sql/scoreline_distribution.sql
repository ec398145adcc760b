-- Frequency and share of each final score.
WITH s AS (SELECT * FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT home_score, away_score, COUNT(*) AS matches, COUNT(*) / (SELECT COUNT(*) FROM s) AS share
FROM s GROUP BY 1, 2
