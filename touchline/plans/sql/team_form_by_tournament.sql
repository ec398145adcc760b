-- Points per match over the latest match days that hold at least five matches.
WITH p AS (SELECT DISTINCT date, home_team, away_team, home_score, away_score, tournament, city, country, neutral FROM match_results
           WHERE date IS NOT NULL AND tournament IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_team <> away_team),
s AS (SELECT home_team AS team, tournament, date, CASE WHEN home_score > away_score THEN 3 WHEN home_score = away_score THEN 1 ELSE 0 END AS pts FROM p
      UNION ALL
      SELECT away_team, tournament, date, CASE WHEN away_score > home_score THEN 3 WHEN home_score = away_score THEN 1 ELSE 0 END FROM p),
r AS (SELECT *, (SELECT COUNT(*) FROM s AS l WHERE l.team = s.team AND l.tournament = s.tournament AND l.date > s.date) AS later FROM s)
SELECT team, tournament, COUNT(*) AS matches, CAST(SUM(pts) AS BIGINT) AS points, SUM(pts) / COUNT(*) AS points_per_game
FROM r WHERE later < 5 GROUP BY 1, 2
