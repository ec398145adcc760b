-- Goal difference per team with dense ranks.
WITH p AS (SELECT * FROM match_results WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL),
s AS (SELECT home_team AS team, away_team AS opponent, home_score AS gf, away_score AS ga, date, tournament FROM p UNION ALL SELECT away_team, home_team, away_score, home_score, date, tournament FROM p),
t AS (SELECT team, CAST(SUM(gf - ga) AS BIGINT) AS goal_difference FROM s GROUP BY 1)
SELECT team, goal_difference, CAST(dense_rank() OVER (ORDER BY goal_difference DESC) AS INT) AS rank FROM t
