-- uses: stream_events, stream_health
SELECT 'access-events' AS topic, 'null_device_id' AS check_name,
       (SELECT count(*) FROM stream_events WHERE device_id IS NULL) AS failures
UNION ALL SELECT 'access-events', 'unknown_device',
       (SELECT count(*) FROM stream_events e WHERE device_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM raw_devices d WHERE d.device_id = e.device_id))
UNION ALL SELECT 'access-events', 'unknown_event_type',
       (SELECT count(*) FROM stream_events WHERE event_type IS NOT NULL
          AND event_type NOT IN ('open', 'close', 'command_failed'))
UNION ALL SELECT 'access-events', 'repeated_event_id',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stream_events WHERE event_id IS NOT NULL
                                         GROUP BY event_id HAVING count(*) > 1))
UNION ALL SELECT 'device-health', 'null_device_id',
       (SELECT count(*) FROM stream_health WHERE device_id IS NULL)
UNION ALL SELECT 'device-health', 'unknown_device',
       (SELECT count(*) FROM stream_health h WHERE device_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM raw_devices d WHERE d.device_id = h.device_id))
UNION ALL SELECT 'device-health', 'missing_metric',
       (SELECT count(*) FROM stream_health
        WHERE battery_pct IS NULL OR signal_strength_dbm IS NULL OR is_online IS NULL)
