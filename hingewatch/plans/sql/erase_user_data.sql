-- uses: raw_union_events
SELECT event_id, device_id, CASE WHEN NOT covered THEN user_id END AS user_id, event_type, trigger_source, created_at,
       CASE WHEN NOT covered THEN lat END AS lat, CASE WHEN NOT covered THEN lon END AS lon
FROM (
  SELECT *, EXISTS (SELECT 1 FROM erasure_requests r WHERE r.user_id = e.user_id
                    AND (r.requested_at IS NULL OR e.created_at IS NULL OR r.requested_at >= e.created_at)) AS covered
  FROM raw_union_events e
)
