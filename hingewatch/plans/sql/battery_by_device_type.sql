-- uses: daily_wide
SELECT device_type, avg(avg_battery_pct) AS avg_battery_pct
FROM daily_wide WHERE device_type IS NOT NULL AND avg_battery_pct IS NOT NULL
GROUP BY device_type
