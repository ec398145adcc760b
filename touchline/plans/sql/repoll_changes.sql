-- Statistics differing between a path's first and latest version.
WITH k AS (
  SELECT *, CAST(regexp_extract(path, 'fixture_(\d+)/', 1) AS BIGINT) AS fixture_id,
         CAST(regexp_extract(path, 'match_minute_(\d+)\.json', 1) AS INT) AS minute
  FROM stat_polls),
r AS (SELECT path, fixture_id, minute, arg_min(response, modified) AS a, arg_max(response, modified) AS b
      FROM k GROUP BY ALL HAVING COUNT(DISTINCT modified) > 1),
v AS (
  SELECT path, fixture_id, minute, 'a' AS ver, generate_subscripts(a, 1) - 1 AS side, unnest(a) AS s FROM r
  UNION ALL
  SELECT path, fixture_id, minute, 'b', generate_subscripts(b, 1) - 1, unnest(b) FROM r),
e AS (SELECT path, fixture_id, minute, ver, side, generate_subscripts(s.statistics, 1) AS pos,
             unnest(s.statistics) AS e FROM v WHERE side < 2),
x AS (SELECT path, fixture_id, minute, ver, side, e.type AS stat,
             COALESCE(TRY_CAST(split_part(e.value, '%', 1) AS BIGINT), 0) AS value
      FROM e WHERE e.type IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY path, ver, side, e.type ORDER BY pos DESC) = 1)
SELECT fixture_id, minute, CAST(side AS INT) AS side, stat,
       COALESCE(MAX(value) FILTER (WHERE ver = 'a'), 0) AS first_value,
       COALESCE(MAX(value) FILTER (WHERE ver = 'b'), 0) AS last_value
FROM x GROUP BY path, fixture_id, minute, side, stat
HAVING first_value <> last_value
