-- Rows breaking each validity rule of the results table.
WITH g AS (
  SELECT date, home_team, away_team, home_score, away_score, tournament, city, country, neutral,
         COUNT(*) AS copies FROM match_results GROUP BY ALL)
SELECT 'null_date' AS rule, CAST(COALESCE(SUM(copies) FILTER (WHERE date IS NULL), 0) AS BIGINT) AS rows FROM g
UNION ALL SELECT 'null_team', CAST(COALESCE(SUM(copies) FILTER (WHERE home_team IS NULL OR away_team IS NULL), 0) AS BIGINT) FROM g
UNION ALL SELECT 'null_score', CAST(COALESCE(SUM(copies) FILTER (WHERE home_score IS NULL OR away_score IS NULL), 0) AS BIGINT) FROM g
UNION ALL SELECT 'same_team', CAST(COALESCE(SUM(copies) FILTER (WHERE home_team = away_team), 0) AS BIGINT) FROM g
UNION ALL SELECT 'untrimmed_name', CAST(COALESCE(SUM(copies) FILTER (
    WHERE regexp_matches(home_team, '^\s|\s$') OR regexp_matches(away_team, '^\s|\s$')), 0) AS BIGINT) FROM g
UNION ALL SELECT 'repeated_row', CAST(COALESCE(SUM(copies - 1), 0) AS BIGINT) FROM g
