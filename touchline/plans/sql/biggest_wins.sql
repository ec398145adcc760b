-- Rows with the ten largest winning margins, ties included.
WITH s AS (SELECT date, home_team, away_team, home_score, away_score, tournament,
                  abs(home_score - away_score) AS margin
           FROM match_results WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY margin DESC) AS INT) AS rank FROM s)
SELECT * FROM r WHERE rank <= 10
