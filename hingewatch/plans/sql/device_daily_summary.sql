-- uses: daily_event_counts, daily_health
SELECT c.device_id, c.date, c.total_events, c.opens, c.closes, c.failures,
       h.avg_battery_pct, h.avg_signal_strength_dbm, h.online_ratio
FROM daily_event_counts c
LEFT JOIN daily_health h ON c.device_id = h.device_id AND c.date = h.date
