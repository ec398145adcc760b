-- Longest run of consecutive unbeaten match days per team.
WITH p AS (SELECT * FROM match_results WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL),
s AS (SELECT home_team AS team, away_team AS opponent, home_score AS gf, away_score AS ga, date, tournament FROM p UNION ALL SELECT away_team, home_team, away_score, home_score, date, tournament FROM p),
d AS (SELECT team, date, COUNT(*) AS n, bool_or(gf < ga) AS lost FROM s GROUP BY 1, 2),
g AS (SELECT *, SUM(CASE WHEN lost THEN 1 ELSE 0 END) OVER (PARTITION BY team ORDER BY date) AS run_id FROM d),
r AS (SELECT team, run_id, COALESCE(SUM(n) FILTER (WHERE NOT lost), 0) AS longest,
             MIN(date) FILTER (WHERE NOT lost) AS run_start, MAX(date) FILTER (WHERE NOT lost) AS run_end
      FROM g GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY longest DESC, run_start ASC NULLS LAST) AS k FROM r)
SELECT team, CAST(longest AS BIGINT) AS longest, CASE WHEN longest > 0 THEN run_start END AS run_start,
       CASE WHEN longest > 0 THEN run_end END AS run_end
FROM b WHERE k = 1
