-- uses: stream_events
SELECT event_id, device_id, user_id, event_type, trigger_source, created_at, lat, lon FROM stream_events
