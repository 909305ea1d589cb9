-- uses: stream_decoded
WITH o AS (
  SELECT topic, msg_timestamp, decode(value) AS txt FROM stream_decoded
  WHERE reason IS NULL OR reason NOT IN ('invalid UTF-8', 'not a JSON object')
), d AS (
  SELECT 'access-events' AS topic, unnest(['event_id', 'device_id', 'event_ts', 'event_type', 'trigger_source', 'user_id', 'lat', 'lon']) AS key
  UNION ALL SELECT 'device-health', unnest(['device_id', 'reported_at', 'battery_pct', 'signal_strength_dbm', 'is_online'])
), f AS (
  SELECT topic, msg_timestamp, key, CASE json_type(txt, '$."' || key || '"')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' ELSE 'array' END AS json_type
  FROM (SELECT *, unnest(json_keys(txt)) AS key FROM o)
  UNION ALL
  SELECT o.topic, msg_timestamp, key, 'absent' FROM o JOIN d USING (topic) WHERE json_type(txt, '$.' || key) IS NULL
)
SELECT topic, key, json_type, (topic, key) IN (SELECT (topic, key) FROM d) AS declared,
       count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM f GROUP BY topic, key, json_type
