-- Messages stamped earlier than a message before them in their topic.
WITH h AS (
  SELECT CAST(regexp_extract(topic, '^fixture_(\d+)$', 1) AS BIGINT) AS fixture_id, "offset", timestamp,
         MAX(timestamp) OVER (PARTITION BY topic ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM stat_messages)
SELECT fixture_id, "offset", timestamp, CAST(epoch_us(high) - epoch_us(timestamp) AS BIGINT) AS behind
FROM h WHERE timestamp < high
