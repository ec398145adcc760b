-- Exact number of distinct opponents per team over rows with both names.
WITH r AS (SELECT * FROM match_results WHERE home_team IS NOT NULL AND away_team IS NOT NULL),
s AS (SELECT home_team AS team, away_team AS opponent FROM r UNION ALL SELECT away_team, home_team FROM r)
SELECT team, COUNT(DISTINCT opponent) AS opponents FROM s GROUP BY 1
