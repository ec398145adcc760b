-- Matches hosted per country among the UEFA Euro rows.
SELECT country AS nation, COUNT(*) AS n_hosted
FROM match_results WHERE tournament = 'UEFA Euro' AND country IS NOT NULL GROUP BY 1
