-- Statistics messages that cannot be used, with the first reason.
WITH q AS (
  SELECT topic, "offset",
         CASE WHEN NOT json_valid(value) THEN 'not_json'
              WHEN COALESCE(json_type(value, '$.minute') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'no_minute'
              WHEN COALESCE(json_type(value, '$.statistics') <> 'ARRAY', true) THEN 'no_statistics' END AS reason
  FROM stat_messages)
SELECT * FROM q WHERE reason IS NOT NULL
