-- uses: dim_household, dim_device, fct_access_events, device_daily_summary
SELECT 'stg_access_events' AS model, (SELECT count(*) FROM raw_access_events) AS rows
UNION ALL SELECT 'stg_devices', (SELECT count(*) FROM raw_devices)
UNION ALL SELECT 'stg_households', (SELECT count(*) FROM raw_households)
UNION ALL SELECT 'stg_device_health', (SELECT count(*) FROM raw_device_health)
UNION ALL SELECT 'dim_household', (SELECT count(*) FROM dim_household)
UNION ALL SELECT 'dim_device', (SELECT count(*) FROM dim_device)
UNION ALL SELECT 'fct_access_events', (SELECT count(*) FROM fct_access_events)
UNION ALL SELECT 'fct_device_daily_summary', (SELECT count(*) FROM device_daily_summary)
