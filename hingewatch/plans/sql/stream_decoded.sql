WITH m AS (
  SELECT topic, "partition" AS msg_partition, "offset" AS msg_offset, "timestamp" AS msg_timestamp,
         value, try(decode(value)) AS txt
  FROM device_messages
), j AS (
  SELECT *, txt IS NOT NULL AS utf8,
         coalesce(try(json_type(txt)) = 'OBJECT', false) AS is_obj
  FROM m
), o AS (
  SELECT *, CASE WHEN is_obj THEN txt END AS otxt FROM j
), k AS (
  SELECT *,
    json_type(otxt, '$.event_id') AS t_event_id,
    json_type(otxt, '$.device_id') AS t_device_id,
    json_type(otxt, '$.event_ts') AS t_event_ts,
    json_type(otxt, '$.event_type') AS t_event_type,
    json_type(otxt, '$.trigger_source') AS t_trigger_source,
    json_type(otxt, '$.user_id') AS t_user_id,
    json_type(otxt, '$.lat') AS t_lat,
    json_type(otxt, '$.lon') AS t_lon,
    json_type(otxt, '$.reported_at') AS t_reported_at,
    json_type(otxt, '$.battery_pct') AS t_battery_pct,
    json_type(otxt, '$.signal_strength_dbm') AS t_signal,
    json_type(otxt, '$.is_online') AS t_is_online,
    json_extract_string(otxt, '$.event_id') AS v_event_id,
    json_extract_string(otxt, '$.device_id') AS v_device_id,
    json_extract_string(otxt, '$.event_ts') AS v_event_ts,
    json_extract_string(otxt, '$.event_type') AS v_event_type,
    json_extract_string(otxt, '$.trigger_source') AS v_trigger_source,
    json_extract_string(otxt, '$.user_id') AS v_user_id,
    json_extract_string(otxt, '$.lat') AS v_lat,
    json_extract_string(otxt, '$.lon') AS v_lon,
    json_extract_string(otxt, '$.reported_at') AS v_reported_at,
    json_extract_string(otxt, '$.battery_pct') AS v_battery_pct,
    json_extract_string(otxt, '$.signal_strength_dbm') AS v_signal,
    json_extract_string(otxt, '$.is_online') AS v_is_online
  FROM o
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(v_device_id, '-?[0-9]+') THEN TRY_CAST(v_device_id AS BIGINT) END AS p_device_id,
    CASE WHEN regexp_full_match(v_user_id, '-?[0-9]+') THEN TRY_CAST(v_user_id AS BIGINT) END AS p_user_id,
    CASE WHEN regexp_full_match(v_event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
         THEN TRY_CAST(replace(v_event_ts, 'T', ' ') AS TIMESTAMP) END AS p_event_ts,
    CASE WHEN regexp_full_match(v_reported_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
         THEN TRY_CAST(replace(v_reported_at, 'T', ' ') AS TIMESTAMP) END AS p_reported_at,
    CASE WHEN regexp_full_match(v_lat, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?') THEN TRY_CAST(v_lat AS DOUBLE) END AS p_lat,
    CASE WHEN regexp_full_match(v_lon, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?') THEN TRY_CAST(v_lon AS DOUBLE) END AS p_lon,
    CASE WHEN regexp_full_match(v_battery_pct, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?') THEN TRY_CAST(v_battery_pct AS DOUBLE) END AS p_battery_pct,
    CASE WHEN regexp_full_match(v_signal, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?') THEN TRY_CAST(v_signal AS DOUBLE) END AS p_signal,
    CASE lower(v_is_online) WHEN 'true' THEN true WHEN 'false' THEN false END AS p_is_online
  FROM k
)
SELECT topic, msg_partition, msg_offset, msg_timestamp, value,
  CASE
    WHEN NOT utf8 THEN 'invalid UTF-8'
    WHEN NOT is_obj THEN 'not a JSON object'
    WHEN topic = 'access-events' THEN CASE
      WHEN t_event_id IS NULL THEN 'missing key event_id'
      WHEN t_device_id IS NULL THEN 'missing key device_id'
      WHEN t_event_ts IS NULL THEN 'missing key event_ts'
      WHEN t_event_type IS NULL THEN 'missing key event_type'
      WHEN t_trigger_source IS NULL THEN 'missing key trigger_source'
      WHEN v_device_id IS NOT NULL AND p_device_id IS NULL THEN 'bad device_id'
      WHEN v_event_ts IS NOT NULL AND p_event_ts IS NULL THEN 'bad time'
      WHEN v_user_id IS NOT NULL AND p_user_id IS NULL THEN 'bad user_id'
      WHEN v_lat IS NOT NULL AND p_lat IS NULL THEN 'bad lat'
      WHEN v_lon IS NOT NULL AND p_lon IS NULL THEN 'bad lon' END
    WHEN topic = 'device-health' THEN CASE
      WHEN t_device_id IS NULL THEN 'missing key device_id'
      WHEN t_reported_at IS NULL THEN 'missing key reported_at'
      WHEN t_battery_pct IS NULL THEN 'missing key battery_pct'
      WHEN t_signal IS NULL THEN 'missing key signal_strength_dbm'
      WHEN t_is_online IS NULL THEN 'missing key is_online'
      WHEN v_device_id IS NOT NULL AND p_device_id IS NULL THEN 'bad device_id'
      WHEN v_reported_at IS NOT NULL AND p_reported_at IS NULL THEN 'bad time'
      WHEN v_battery_pct IS NOT NULL AND p_battery_pct IS NULL THEN 'bad number'
      WHEN v_signal IS NOT NULL AND p_signal IS NULL THEN 'bad number'
      WHEN v_is_online IS NOT NULL AND p_is_online IS NULL THEN 'bad boolean' END
    ELSE 'unknown topic' END AS reason,
  v_event_id AS event_id, p_device_id AS device_id,
  CASE WHEN t_user_id IS NULL THEN 1 ELSE p_user_id END AS user_id,
  v_event_type AS event_type, v_trigger_source AS trigger_source, p_event_ts AS created_at,
  CASE WHEN t_lat IS NULL THEN 0.0 ELSE p_lat END AS lat,
  CASE WHEN t_lon IS NULL THEN 0.0 ELSE p_lon END AS lon,
  p_reported_at AS reported_at, p_battery_pct AS battery_pct, p_signal AS signal_strength_dbm,
  p_is_online AS is_online
FROM p
