-- Distinct results rows (nulls equal) with their number of copies.
SELECT date, home_team, away_team, home_score, away_score, tournament, city, country, neutral,
       COUNT(*) AS copies
FROM match_results GROUP BY ALL
