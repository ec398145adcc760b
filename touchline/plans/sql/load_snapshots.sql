-- Each poll path's latest version, classified, with its version count.
WITH k AS (
  SELECT *, CAST(regexp_extract(path, 'fixture_(\d+)/', 1) AS BIGINT) AS fixture_id,
         CAST(regexp_extract(path, 'match_minute_(\d+)\.json', 1) AS INT) AS minute
  FROM stat_polls),
v AS (SELECT path, COUNT(DISTINCT modified) AS versions FROM k GROUP BY 1),
l AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC) = 1)
SELECT fixture_id, minute, modified,
       CASE WHEN len(response) > 0 THEN 'populated'
            WHEN regexp_replace(errors, '\s', '', 'g') = '[]' THEN 'empty' ELSE 'error' END AS status,
       CAST(len(response) AS INT) AS teams, versions,
       parameters.fixture = CAST(fixture_id AS VARCHAR) AS fixture_matches
FROM l JOIN v USING (path)
