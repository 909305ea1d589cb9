WITH d AS (
  SELECT DISTINCT event_id, device_id, user_id, replace(lower(trim(event_type, ' ')), ' ', '_') AS event_type,
         trigger_source, created_at, lat, lon
  FROM raw_access_events
)
SELECT * FROM d
WHERE (event_type IS NULL OR event_type IN ('open', 'close', 'command_failed'))
  AND device_id IN (SELECT device_id FROM raw_devices)
  AND event_id IN (SELECT event_id FROM d GROUP BY event_id HAVING count(*) = 1)
