-- uses: stream_health
SELECT device_id, reported_at, battery_pct, signal_strength_dbm, is_online FROM stream_health
