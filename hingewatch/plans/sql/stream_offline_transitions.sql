-- uses: stream_health
SELECT device_id, next_at AS offline_at, reported_at AS last_online_at FROM (
  SELECT device_id, reported_at, is_online,
         lead(reported_at) OVER w AS next_at, lead(is_online) OVER w AS next_online
  FROM (SELECT device_id, reported_at, battery_pct, signal_strength_dbm, is_online,
               min((msg_timestamp, msg_partition, msg_offset)) AS m
        FROM stream_health
        WHERE device_id IS NOT NULL AND reported_at IS NOT NULL AND is_online IS NOT NULL
        GROUP BY ALL) r
  WINDOW w AS (PARTITION BY device_id ORDER BY reported_at, m)) s
WHERE is_online AND NOT next_online
