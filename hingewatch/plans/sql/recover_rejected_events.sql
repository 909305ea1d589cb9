-- uses: stream_decoded
WITH refused AS (
  SELECT *, decode(value) AS txt,
         split_part(event_id, '-', 1) AS own_device, split_part(event_id, '-', 2) AS own_millis
  FROM stream_decoded
  WHERE topic = 'access-events' AND reason NOT IN ('invalid UTF-8', 'not a JSON object')
    AND regexp_full_match(event_id, '[0-9]+-[0-9]+')
), restored AS (
  SELECT * REPLACE (
    CASE WHEN json_type(txt, '$.device_id') IS NULL OR json_extract_string(txt, '$.device_id') IS NOT NULL
         THEN coalesce(device_id, TRY_CAST(own_device AS BIGINT)) END AS device_id,
    CASE WHEN json_type(txt, '$.event_ts') IS NULL OR json_extract_string(txt, '$.event_ts') IS NOT NULL
         THEN coalesce(created_at, make_timestamp(1000 * TRY_CAST(own_millis AS BIGINT))) END AS created_at)
  FROM refused
)
SELECT msg_partition AS "partition", msg_offset AS "offset", event_id, device_id, user_id, event_type, trigger_source,
       created_at, lat, lon
FROM restored
WHERE json_type(txt, '$.event_type') IS NOT NULL AND json_type(txt, '$.trigger_source') IS NOT NULL
  AND (device_id IS NOT NULL OR json_type(txt, '$.device_id') = 'NULL')
  AND (created_at IS NOT NULL OR json_type(txt, '$.event_ts') = 'NULL')
  AND (user_id IS NOT NULL OR json_type(txt, '$.user_id') = 'NULL')
  AND (lat IS NOT NULL OR json_type(txt, '$.lat') = 'NULL')
  AND (lon IS NOT NULL OR json_type(txt, '$.lon') = 'NULL')
