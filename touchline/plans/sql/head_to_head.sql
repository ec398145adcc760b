-- Record of every unordered pair of different teams over played rows.
WITH p AS (SELECT * FROM match_results WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL),
q AS (SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
             CASE WHEN home_team < away_team THEN home_score ELSE away_score END AS ag,
             CASE WHEN home_team < away_team THEN away_score ELSE home_score END AS bg
      FROM p WHERE home_team <> away_team)
SELECT team_a, team_b, COUNT(*) AS played,
       CAST(SUM(CASE WHEN ag > bg THEN 1 ELSE 0 END) AS BIGINT) AS a_wins,
       CAST(SUM(CASE WHEN ag < bg THEN 1 ELSE 0 END) AS BIGINT) AS b_wins,
       CAST(SUM(CASE WHEN ag = bg THEN 1 ELSE 0 END) AS BIGINT) AS draws,
       CAST(SUM(ag) AS BIGINT) AS a_goals, CAST(SUM(bg) AS BIGINT) AS b_goals
FROM q GROUP BY 1, 2
