-- Games and own goals per team before and from 2021-06-11 among dated UEFA Euro rows.
WITH m AS (SELECT * FROM match_results WHERE tournament = 'UEFA Euro' AND date IS NOT NULL),
s AS (SELECT home_team AS team, home_score AS g, date FROM m
      UNION ALL SELECT away_team, away_score, date FROM m)
SELECT team,
       CAST(COUNT(*) FILTER (WHERE date < DATE '2021-06-11') AS BIGINT) AS old_games,
       CAST(COALESCE(SUM(g) FILTER (WHERE date < DATE '2021-06-11'), 0) AS BIGINT) AS old_goals,
       CAST(COUNT(*) FILTER (WHERE date >= DATE '2021-06-11') AS BIGINT) AS recent_games,
       CAST(COALESCE(SUM(g) FILTER (WHERE date >= DATE '2021-06-11'), 0) AS BIGINT) AS recent_goals
FROM s WHERE team IS NOT NULL GROUP BY team
