SELECT event_id, count(*) AS occurrences,
       count(DISTINCT (event_id, device_id, user_id, event_type, trigger_source, created_at, lat, lon)) AS versions
FROM raw_access_events WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) > 1
