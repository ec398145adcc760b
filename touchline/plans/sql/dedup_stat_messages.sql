-- One row per delivery: messages of a topic with equal value and timestamp.
SELECT CAST(regexp_extract(topic, '^fixture_(\d+)$', 1) AS BIGINT) AS fixture_id, MIN("offset") AS "offset",
       timestamp, COUNT(*) AS copies
FROM stat_messages GROUP BY topic, value, timestamp
