-- uses: stream_health
SELECT device_id, reported_at, battery_pct, signal_strength_dbm, is_online FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id
             ORDER BY reported_at DESC, msg_timestamp DESC, msg_partition DESC, msg_offset DESC) AS rn
  FROM stream_health WHERE device_id IS NOT NULL AND reported_at IS NOT NULL) h
WHERE rn = 1
