-- Home-side outcomes per tournament and neutral flag over played rows.
WITH p AS (SELECT * FROM match_results WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT tournament, neutral, COUNT(*) AS played,
       CAST(SUM(CASE WHEN home_score > away_score THEN 1 ELSE 0 END) AS BIGINT) AS home_wins,
       CAST(SUM(CASE WHEN home_score = away_score THEN 1 ELSE 0 END) AS BIGINT) AS draws,
       CAST(SUM(CASE WHEN home_score < away_score THEN 1 ELSE 0 END) AS BIGINT) AS away_wins,
       SUM(CASE WHEN home_score > away_score THEN 1 ELSE 0 END) / COUNT(*) AS home_win_rate
FROM p WHERE tournament IS NOT NULL AND neutral IS NOT NULL GROUP BY 1, 2
