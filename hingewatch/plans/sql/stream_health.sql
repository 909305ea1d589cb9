-- uses: stream_decoded
SELECT device_id, reported_at, battery_pct, signal_strength_dbm, is_online,
       msg_partition, msg_offset, msg_timestamp
FROM stream_decoded WHERE topic = 'device-health' AND reason IS NULL
