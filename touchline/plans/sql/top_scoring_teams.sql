-- The ten teams with most goals over all rows, ties included.
WITH s AS (SELECT home_team AS team, home_score AS g FROM match_results
           UNION ALL SELECT away_team, away_score FROM match_results),
t AS (SELECT team, CAST(COALESCE(SUM(g), 0) AS BIGINT) AS goals FROM s WHERE team IS NOT NULL GROUP BY 1),
r AS (SELECT team, goals, CAST(rank() OVER (ORDER BY goals DESC) AS INT) AS rank FROM t)
SELECT * FROM r WHERE rank <= 10
