SELECT device_id, reported_at, CASE WHEN NOT isnan(battery_pct) THEN battery_pct END AS battery_pct,
       signal_strength_dbm, is_online
FROM raw_device_health
