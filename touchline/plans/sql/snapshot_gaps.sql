-- Minutes without any poll file inside each match's populated span.
WITH k AS (
  SELECT *, CAST(regexp_extract(path, 'fixture_(\d+)/', 1) AS BIGINT) AS fixture_id,
         CAST(regexp_extract(path, 'match_minute_(\d+)\.json', 1) AS INT) AS minute
  FROM stat_polls),
l AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified DESC) = 1),
kept AS (SELECT * FROM l WHERE minute BETWEEN 1 AND 100),
pop AS (SELECT * FROM kept WHERE len(response) > 0),
span AS (SELECT fixture_id, MIN(minute) AS first, MAX(minute) AS last FROM pop GROUP BY 1),
m AS (SELECT fixture_id, CAST(unnest(range(first + 1, last)) AS INT) AS minute FROM span)
SELECT fixture_id, minute FROM m ANTI JOIN kept USING (fixture_id, minute)
