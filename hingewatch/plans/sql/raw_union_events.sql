-- uses: stream_ingest_events
SELECT * FROM raw_access_events UNION ALL SELECT * FROM stream_ingest_events
