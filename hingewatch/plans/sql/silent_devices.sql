-- uses: dim_device
SELECT d.device_id, (SELECT max(created_at) FROM raw_access_events e WHERE e.device_id = d.device_id) AS last_event_ts
FROM dim_device d
WHERE NOT EXISTS (SELECT 1 FROM raw_access_events e WHERE e.device_id = d.device_id
                  AND CAST(e.created_at AS DATE) BETWEEN DATE '2026-02-22' AND DATE '2026-02-28')
