-- uses: events_wide
SELECT device_type, CAST(hour(event_ts) AS INTEGER) AS hour, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'command_failed') AS failures
FROM events_wide WHERE device_type IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1, 2
