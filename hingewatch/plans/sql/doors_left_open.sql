-- uses: stream_decoded, stream_events
WITH e AS (
  SELECT device_id, created_at, event_type = 'close' AS closes, max(created_at) OVER () AS newest
  FROM stream_events WHERE device_id IS NOT NULL AND created_at IS NOT NULL AND event_type IN ('open', 'close')
), n AS (
  SELECT *, min(CASE WHEN closes THEN created_at END) OVER (
    PARTITION BY device_id ORDER BY created_at, closes ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS closed_at
  FROM e
)
SELECT device_id, min(created_at) AS opened_at, closed_at
FROM n WHERE NOT closes GROUP BY device_id, closed_at, newest
HAVING coalesce(closed_at, newest) >= min(created_at) + INTERVAL 30 MINUTE
