-- Dated UEFA Euro rows labelled old (before 2021-06-11) or recent.
SELECT date, home_team, away_team, home_score, away_score, tournament, city, country, neutral,
       CASE WHEN date < DATE '2021-06-11' THEN 'old' ELSE 'recent' END AS period
FROM match_results WHERE tournament = 'UEFA Euro' AND date IS NOT NULL
