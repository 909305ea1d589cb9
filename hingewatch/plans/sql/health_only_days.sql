-- uses: device_daily_summary
SELECT h.device_id, h.date, h.reports, h.avg_battery_pct, h.avg_signal_strength_dbm, h.online_ratio
FROM (
  SELECT device_id, date_trunc('day', reported_at) AS date, count(*) AS reports,
         avg(CASE WHEN NOT isnan(battery_pct) THEN battery_pct END) AS avg_battery_pct,
         avg(signal_strength_dbm) AS avg_signal_strength_dbm,
         CAST(count(*) FILTER (WHERE is_online) AS DOUBLE) / count(*) AS online_ratio
  FROM raw_device_health WHERE device_id IS NOT NULL AND reported_at IS NOT NULL
  GROUP BY 1, 2) h
WHERE NOT EXISTS (SELECT 1 FROM device_daily_summary s WHERE s.device_id = h.device_id AND s.date = h.date)
