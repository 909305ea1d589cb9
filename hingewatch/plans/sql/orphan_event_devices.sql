SELECT e.device_id, count(*) AS events, min(e.created_at) AS first_seen, max(e.created_at) AS last_seen
FROM raw_access_events e
WHERE e.device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_devices d WHERE d.device_id = e.device_id)
GROUP BY e.device_id
