-- Played rows and clean sheets per team.
WITH p AS (SELECT * FROM match_results WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL),
s AS (SELECT home_team AS team, away_team AS opponent, home_score AS gf, away_score AS ga, date, tournament FROM p UNION ALL SELECT away_team, home_team, away_score, home_score, date, tournament FROM p)
SELECT team, COUNT(*) AS played, CAST(SUM(CASE WHEN ga = 0 THEN 1 ELSE 0 END) AS BIGINT) AS clean_sheets
FROM s GROUP BY 1
