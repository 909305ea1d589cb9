-- uses: events_wide
SELECT event_ts, event_id, device_id, device_type, model, event_type, trigger_source, region
FROM events_wide
ORDER BY event_ts DESC NULLS LAST, event_id ASC NULLS LAST, device_id NULLS LAST,
         device_type NULLS LAST, model NULLS LAST, event_type NULLS LAST,
         trigger_source NULLS LAST, region NULLS LAST
LIMIT 100
