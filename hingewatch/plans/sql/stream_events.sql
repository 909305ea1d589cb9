-- uses: stream_decoded
SELECT event_id, device_id, user_id, event_type, trigger_source, created_at, lat, lon,
       msg_partition, msg_offset, msg_timestamp
FROM stream_decoded WHERE topic = 'access-events' AND reason IS NULL
