-- Home and away games per team of the UEFA Euro rows, teams on both sides.
WITH m AS (SELECT * FROM match_results WHERE tournament = 'UEFA Euro'),
h AS (SELECT home_team AS team, COUNT(*) AS n FROM m WHERE home_team IS NOT NULL GROUP BY 1),
a AS (SELECT away_team AS team, COUNT(*) AS n FROM m WHERE away_team IS NOT NULL GROUP BY 1)
SELECT team AS nation, CAST(h.n AS BIGINT) AS home_games, CAST(a.n AS BIGINT) AS away_games
FROM h JOIN a USING (team)
