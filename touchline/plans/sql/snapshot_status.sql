-- Per match: polls by status in minutes 1-100, polls past 100, re-polled paths.
WITH k AS (
  SELECT *, CAST(regexp_extract(path, 'fixture_(\d+)/', 1) AS BIGINT) AS fixture_id,
         CAST(regexp_extract(path, 'match_minute_(\d+)\.json', 1) AS INT) AS minute
  FROM stat_polls),
v AS (SELECT path, COUNT(DISTINCT modified) AS versions FROM k GROUP BY 1),
l AS (SELECT *, CASE WHEN len(response) > 0 THEN 'populated'
                     WHEN regexp_replace(errors, '\s', '', 'g') = '[]' THEN 'empty' ELSE 'error' END AS status
      FROM k QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC) = 1)
SELECT fixture_id,
       CAST(COUNT(*) FILTER (WHERE minute BETWEEN 1 AND 100 AND status = 'populated') AS BIGINT) AS populated,
       CAST(COUNT(*) FILTER (WHERE minute BETWEEN 1 AND 100 AND status = 'empty') AS BIGINT) AS empty,
       CAST(COUNT(*) FILTER (WHERE minute BETWEEN 1 AND 100 AND status = 'error') AS BIGINT) AS failed,
       CAST(COUNT(*) FILTER (WHERE minute > 100) AS BIGINT) AS over_limit,
       CAST(COUNT(*) FILTER (WHERE versions > 1) AS BIGINT) AS repolled,
       MIN(minute) FILTER (WHERE minute BETWEEN 1 AND 100 AND status = 'populated') AS first_populated,
       MAX(minute) FILTER (WHERE minute BETWEEN 1 AND 100 AND status = 'populated') AS last_populated
FROM l JOIN v USING (path) GROUP BY 1
