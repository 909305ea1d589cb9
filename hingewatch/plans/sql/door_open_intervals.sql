SELECT device_id, created_at AS opened_at, next_at AS closed_at,
       epoch_us(next_at - created_at) / 1000000.0 AS open_seconds
FROM (
  SELECT device_id, event_type, created_at,
         lead(event_type) OVER w AS next_type, lead(created_at) OVER w AS next_at
  FROM (SELECT DISTINCT event_id, device_id, event_type, created_at FROM (
          SELECT DISTINCT * FROM raw_access_events)
        WHERE device_id IS NOT NULL AND created_at IS NOT NULL AND event_type IN ('open', 'close')) r
  WINDOW w AS (PARTITION BY device_id ORDER BY created_at, event_id)) s
WHERE event_type = 'open' AND next_type = 'close'
