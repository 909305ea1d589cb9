-- uses: stream_events, stream_health
SELECT c.device_id, c.date, c.total_events, c.opens, c.closes, c.failures,
       h.avg_battery_pct, h.avg_signal_strength_dbm, h.online_ratio
FROM (SELECT device_id, date_trunc('day', created_at) AS date, count(*) AS total_events,
             count(*) FILTER (WHERE event_type = 'open') AS opens,
             count(*) FILTER (WHERE event_type = 'close') AS closes,
             count(*) FILTER (WHERE event_type = 'command_failed') AS failures
      FROM stream_events GROUP BY 1, 2) c
LEFT JOIN (SELECT device_id, date_trunc('day', reported_at) AS date,
                  avg(CASE WHEN NOT isnan(battery_pct) THEN battery_pct END) AS avg_battery_pct,
                  avg(signal_strength_dbm) AS avg_signal_strength_dbm,
                  CAST(count(*) FILTER (WHERE is_online) AS DOUBLE) / count(*) AS online_ratio
           FROM stream_health GROUP BY 1, 2) h
  ON c.device_id = h.device_id AND c.date = h.date
