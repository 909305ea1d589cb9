-- uses: dim_device
SELECT trigger_source, device_type,
       count(*) FILTER (WHERE event_type = 'command_failed') AS failures, count(*) AS total_events,
       100.0 * count(*) FILTER (WHERE event_type = 'command_failed') / count(*) AS failure_rate
FROM raw_access_events JOIN dim_device USING (device_id) WHERE trigger_source IS NOT NULL AND device_type IS NOT NULL
GROUP BY trigger_source, device_type
