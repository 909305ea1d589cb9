-- uses: stream_events
SELECT date_trunc('hour', created_at) AS window_start,
       date_trunc('hour', created_at) + INTERVAL 1 HOUR AS window_end,
       event_type, count(*) AS events
FROM stream_events WHERE created_at IS NOT NULL
GROUP BY 1, 2, 3
