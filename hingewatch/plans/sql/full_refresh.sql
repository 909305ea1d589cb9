-- uses: device_daily_summary
SELECT * FROM device_daily_summary
