SELECT event_type, count(*) AS rows FROM raw_access_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('open', 'close', 'command_failed')
GROUP BY event_type
