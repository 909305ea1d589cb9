SELECT table_name, column_name, rows, nulls FROM (
  SELECT 'raw_households' AS table_name, unnest(['household_id', 'region', 'timezone']) AS column_name,
         count(*) AS rows,
         unnest([count(*) - count(household_id), count(*) - count(region), count(*) - count(timezone)]) AS nulls
  FROM raw_households
  UNION ALL
  SELECT 'raw_devices', unnest(['device_id', 'household_id', 'device_type', 'model', 'firmware_version', 'installed_at']),
         count(*),
         unnest([count(*) - count(device_id), count(*) - count(household_id), count(*) - count(device_type),
                 count(*) - count(model), count(*) - count(firmware_version), count(*) - count(installed_at)])
  FROM raw_devices
  UNION ALL
  SELECT 'raw_access_events', unnest(['event_id', 'device_id', 'user_id', 'event_type', 'trigger_source', 'created_at', 'lat', 'lon']),
         count(*),
         unnest([count(*) - count(event_id), count(*) - count(device_id), count(*) - count(user_id),
                 count(*) - count(event_type), count(*) - count(trigger_source), count(*) - count(created_at),
                 count(*) - count(lat), count(*) - count(lon)])
  FROM raw_access_events
  UNION ALL
  SELECT 'raw_device_health', unnest(['device_id', 'reported_at', 'battery_pct', 'signal_strength_dbm', 'is_online']),
         count(*),
         unnest([count(*) - count(device_id), count(*) - count(reported_at),
                 count(*) FILTER (WHERE battery_pct IS NULL OR isnan(battery_pct)),
                 count(*) - count(signal_strength_dbm), count(*) - count(is_online)])
  FROM raw_device_health)
