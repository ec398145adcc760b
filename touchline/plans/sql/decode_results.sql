-- Typed results rows of every data line of the results stream.
WITH d AS (
  SELECT "partition", "offset", timestamp, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'VARCHAR' THEN json_extract_string(value, '$') END AS line
  FROM result_messages),
f AS (SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw FROM d),
u AS (SELECT *, list_transform(raw, lambda x: CASE WHEN x = '' OR x = '""' THEN NULL
                                             WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS fl
      FROM f),
r AS (
  SELECT *, CASE
      WHEN line IS NULL THEN 'not_json'
      WHEN line = 'date,home_team,away_team,home_score,away_score,tournament,city,country,neutral' THEN 'header'
      WHEN len(fl) <> 9 THEN 'field_count'
      WHEN (fl[1] IS NOT NULL AND NOT (regexp_full_match(fl[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(fl[1] AS DATE) IS NOT NULL))
        OR (fl[4] IS NOT NULL AND NOT (regexp_full_match(fl[4], '[+-]?[0-9]+') AND TRY_CAST(fl[4] AS BIGINT) IS NOT NULL))
        OR (fl[5] IS NOT NULL AND NOT (regexp_full_match(fl[5], '[+-]?[0-9]+') AND TRY_CAST(fl[5] AS BIGINT) IS NOT NULL))
        OR (fl[9] IS NOT NULL AND fl[9] NOT IN ('TRUE', 'FALSE')) THEN 'bad_value' END AS reason
  FROM u),
rows AS (
  SELECT "partition", "offset", timestamp, CAST(fl[1] AS DATE) AS date, fl[2] AS home_team, fl[3] AS away_team,
         CAST(fl[4] AS BIGINT) AS home_score, CAST(fl[5] AS BIGINT) AS away_score, fl[6] AS tournament,
         fl[7] AS city, fl[8] AS country, fl[9] = 'TRUE' AS neutral
  FROM r WHERE reason IS NULL)
SELECT "partition", "offset", date, home_team, away_team, home_score, away_score, tournament, city, country, neutral FROM rows
