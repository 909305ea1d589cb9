-- uses: fct_access_events
SELECT household_id, count(DISTINCT device_id) AS active_devices, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'command_failed') AS failures,
       max(event_ts) AS last_event_ts
FROM fct_access_events WHERE household_key IS NOT NULL
GROUP BY household_id
