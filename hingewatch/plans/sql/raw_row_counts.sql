-- uses: stream_events, stream_health
SELECT (SELECT count(*) FROM raw_access_events) + (SELECT count(*) FROM stream_events) AS events,
       (SELECT count(*) FROM raw_device_health) + (SELECT count(*) FROM stream_health) AS health
