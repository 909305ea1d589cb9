-- uses: stream_events
SELECT event_id, device_id, user_id, event_type, trigger_source, created_at, lat, lon FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY msg_timestamp, msg_partition, msg_offset) AS rn
  FROM stream_events WHERE event_id IS NOT NULL) d
WHERE rn = 1
UNION ALL
SELECT event_id, device_id, user_id, event_type, trigger_source, created_at, lat, lon
FROM stream_events WHERE event_id IS NULL
