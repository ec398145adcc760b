-- Normal forms (trimmed, lower case) with two or more raw spellings.
WITH n AS (SELECT home_team AS name FROM match_results WHERE home_team IS NOT NULL
           UNION ALL SELECT away_team FROM match_results WHERE away_team IS NOT NULL)
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS normal,
       list_sort(list_distinct(list(name))) AS variants, COUNT(*) AS rows
FROM n GROUP BY 1 HAVING COUNT(DISTINCT name) >= 2
