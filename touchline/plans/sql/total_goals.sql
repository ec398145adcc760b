-- Goals per team of the UEFA Euro rows, for teams seen on both sides.
WITH m AS (SELECT * FROM match_results WHERE tournament = 'UEFA Euro'),
h AS (SELECT home_team AS team, COUNT(*) AS n, COALESCE(SUM(home_score), 0) AS g
      FROM m WHERE home_team IS NOT NULL GROUP BY 1),
a AS (SELECT away_team AS team, COUNT(*) AS n, COALESCE(SUM(away_score), 0) AS g
      FROM m WHERE away_team IS NOT NULL GROUP BY 1)
SELECT h.team, CAST(h.g + a.g AS BIGINT) AS score FROM h JOIN a USING (team)
