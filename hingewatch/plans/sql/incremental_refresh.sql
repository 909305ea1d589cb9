-- uses: dim_device, dim_household, stream_ingest_events, stream_ingest_health
WITH ev AS (SELECT * FROM raw_access_events UNION ALL SELECT * FROM stream_ingest_events),
hl AS (SELECT * FROM raw_device_health UNION ALL SELECT * FROM stream_ingest_health),
fact AS (
  SELECT e.device_id, e.created_at AS event_ts, e.event_type
  FROM ev e LEFT JOIN dim_device d ON e.device_id = d.device_id
  LEFT JOIN dim_household h ON d.household_id = h.household_id),
counts AS (
  SELECT device_id, date_trunc('day', event_ts) AS date, CAST(count(*) AS BIGINT) AS total_events,
         CAST(count(*) FILTER (WHERE event_type = 'open') AS BIGINT) AS opens,
         CAST(count(*) FILTER (WHERE event_type = 'close') AS BIGINT) AS closes,
         CAST(count(*) FILTER (WHERE event_type = 'command_failed') AS BIGINT) AS failures
  FROM fact GROUP BY 1, 2),
health AS (
  SELECT device_id, date_trunc('day', reported_at) AS date,
         avg(CASE WHEN NOT isnan(battery_pct) THEN battery_pct END) AS avg_battery_pct,
         avg(signal_strength_dbm) AS avg_signal_strength_dbm,
         CAST(count(*) FILTER (WHERE is_online) AS DOUBLE) / count(*) AS online_ratio
  FROM hl GROUP BY 1, 2)
SELECT c.*, h.avg_battery_pct, h.avg_signal_strength_dbm, h.online_ratio
FROM counts c LEFT JOIN health h ON c.device_id = h.device_id AND c.date = h.date
