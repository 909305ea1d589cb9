-- uses: fct_access_events
SELECT device_id, date_trunc('day', event_ts) AS date,
       CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(*) FILTER (WHERE event_type = 'open') AS BIGINT) AS opens,
       CAST(count(*) FILTER (WHERE event_type = 'close') AS BIGINT) AS closes,
       CAST(count(*) FILTER (WHERE event_type = 'command_failed') AS BIGINT) AS failures
FROM fct_access_events
GROUP BY 1, 2
