-- uses: dim_device, dim_household, raw_union_events, incremental_event_fact, incremental_refresh
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 1 AS pos, 'stg_access_events' AS model, 'event_id' AS column_name, 'not_null' AS check_name,
         (SELECT count(*) FROM raw_union_events WHERE event_id IS NULL) AS failures
  UNION ALL SELECT 2, 'stg_access_events', 'event_id', 'unique',
         (SELECT count(*) FROM (SELECT event_id FROM raw_union_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1))
  UNION ALL SELECT 3, 'stg_access_events', 'event_type', 'accepted_values',
         (SELECT count(DISTINCT event_type) FROM raw_union_events WHERE event_type NOT IN ('open', 'close', 'command_failed'))
  UNION ALL SELECT 4, 'dim_device', 'device_key', 'not_null', (SELECT count(*) FROM dim_device WHERE device_key IS NULL)
  UNION ALL SELECT 5, 'dim_device', 'device_key', 'unique',
         (SELECT count(*) FROM (SELECT device_key FROM dim_device WHERE device_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 6, 'dim_device', 'device_id', 'not_null', (SELECT count(*) FROM dim_device WHERE device_id IS NULL)
  UNION ALL SELECT 7, 'dim_device', 'household_id', 'not_null', (SELECT count(*) FROM dim_device WHERE household_id IS NULL)
  UNION ALL SELECT 8, 'dim_household', 'household_key', 'not_null', (SELECT count(*) FROM dim_household WHERE household_key IS NULL)
  UNION ALL SELECT 9, 'dim_household', 'household_key', 'unique',
         (SELECT count(*) FROM (SELECT household_key FROM dim_household WHERE household_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 10, 'dim_household', 'household_id', 'not_null', (SELECT count(*) FROM dim_household WHERE household_id IS NULL)
  UNION ALL SELECT 11, 'fct_access_events', 'event_id', 'not_null', (SELECT count(*) FROM incremental_event_fact WHERE event_id IS NULL)
  UNION ALL SELECT 12, 'fct_access_events', 'event_id', 'unique',
         (SELECT count(*) FROM (SELECT event_id FROM incremental_event_fact WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 13, 'fct_access_events', 'device_id', 'not_null', (SELECT count(*) FROM incremental_event_fact WHERE device_id IS NULL)
  UNION ALL SELECT 14, 'fct_access_events', 'device_id', 'relationships',
         (SELECT count(*) FROM incremental_event_fact f WHERE f.device_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM dim_device d WHERE d.device_id = f.device_id))
  UNION ALL SELECT 15, 'fct_access_events', 'household_id', 'relationships',
         (SELECT count(*) FROM incremental_event_fact f WHERE f.household_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM dim_household h WHERE h.household_id = f.household_id))
  UNION ALL SELECT 16, 'fct_device_daily_summary', 'device_id', 'not_null',
         (SELECT count(*) FROM incremental_refresh WHERE device_id IS NULL)
  UNION ALL SELECT 17, 'fct_device_daily_summary', 'device_id', 'relationships',
         (SELECT count(*) FROM incremental_refresh s WHERE s.device_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM dim_device d WHERE d.device_id = s.device_id))
  UNION ALL SELECT 18, 'fct_device_daily_summary', 'date', 'not_null',
         (SELECT count(*) FROM incremental_refresh WHERE date IS NULL)
) checks ORDER BY pos
