-- First and last meeting and number of meetings of each unordered pair.
SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
       MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS meetings
FROM match_results WHERE date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
GROUP BY 1, 2
