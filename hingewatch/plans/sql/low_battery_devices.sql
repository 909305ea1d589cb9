-- uses: daily_health
SELECT device_id, date, avg_battery_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY date DESC) AS rn
  FROM daily_health
  WHERE device_id IS NOT NULL AND date IS NOT NULL AND avg_battery_pct IS NOT NULL) t
WHERE rn = 1 AND avg_battery_pct < 20.0
