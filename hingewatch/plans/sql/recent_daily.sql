-- uses: daily_wide
SELECT date, device_id, device_type, model, total_events, opens, closes, failures,
       avg_battery_pct, online_ratio
FROM daily_wide ORDER BY date DESC NULLS LAST, device_id ASC NULLS LAST LIMIT 100
