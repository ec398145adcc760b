-- Goals per team of the UEFA Euro rows, one-sided teams kept.
WITH m AS (SELECT * FROM match_results WHERE tournament = 'UEFA Euro'),
h AS (SELECT home_team AS team, COALESCE(SUM(home_score), 0) AS g
      FROM m WHERE home_team IS NOT NULL GROUP BY 1),
a AS (SELECT away_team AS team, COALESCE(SUM(away_score), 0) AS g
      FROM m WHERE away_team IS NOT NULL GROUP BY 1)
SELECT team, CAST(COALESCE(h.g, 0) + COALESCE(a.g, 0) AS BIGINT) AS score FROM h FULL JOIN a USING (team)
