-- uses: stream_events, dim_device
SELECT d.model, count(*) FILTER (WHERE e.event_type = 'command_failed') AS failures, count(*) AS total_events,
       100.0 * count(*) FILTER (WHERE e.event_type = 'command_failed') / count(*) AS failure_rate
FROM stream_events e JOIN dim_device d ON e.device_id = d.device_id
WHERE d.model IS NOT NULL
GROUP BY d.model
