-- Each match's minute records in one array ordered by minute.
WITH k AS (
  SELECT *, CAST(regexp_extract(path, 'fixture_(\d+)/', 1) AS BIGINT) AS fixture_id,
         CAST(regexp_extract(path, 'match_minute_(\d+)\.json', 1) AS INT) AS minute
  FROM stat_polls),
l AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC) = 1),
kept AS (SELECT * FROM l WHERE minute BETWEEN 1 AND 100),
pop AS (SELECT * FROM kept WHERE len(response) > 0)
SELECT fixture_id, list({'minute': minute, 'statistics': response} ORDER BY minute) AS records
FROM kept GROUP BY 1
