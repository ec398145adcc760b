-- Delivery sessions per match separated by silences over 30 seconds.
WITH t AS (
  SELECT CAST(regexp_extract(topic, '^fixture_(\d+)$', 1) AS BIGINT) AS fixture_id, timestamp,
         CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY topic ORDER BY timestamp) > INTERVAL 30 SECOND
              THEN 1 ELSE 0 END AS brk
  FROM stat_messages),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY fixture_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT fixture_id, MIN(timestamp) AS session_start, MAX(timestamp) AS session_end, COUNT(*) AS messages
FROM s GROUP BY fixture_id, sid
