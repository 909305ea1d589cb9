SELECT device_id, date_trunc('day', reported_at) AS date,
       avg(CASE WHEN NOT isnan(battery_pct) THEN battery_pct END) AS avg_battery_pct,
       avg(signal_strength_dbm) AS avg_signal_strength_dbm,
       CAST(count(*) FILTER (WHERE is_online) AS DOUBLE) / count(*) AS online_ratio
FROM raw_device_health
GROUP BY 1, 2
