-- uses: device_history_scd2
WITH h AS (
  SELECT *, lag(firmware_version) OVER w AS before_version, lag(valid_from) OVER w AS before_from
  FROM device_history_scd2 WHERE valid_to IS NULL OR valid_to <> valid_from
  WINDOW w AS (PARTITION BY device_id ORDER BY valid_from)
), u AS (
  SELECT h.device_id, h.valid_from, before_version AS from_version, firmware_version AS to_version,
    count(*) FILTER (WHERE e.created_at < valid_from AND e.created_at >= valid_from - INTERVAL 7 DAY AND e.created_at >= before_from) AS eb,
    count(*) FILTER (WHERE e.created_at < valid_from AND e.created_at >= valid_from - INTERVAL 7 DAY AND e.created_at >= before_from AND event_type = 'command_failed') AS fb,
    count(*) FILTER (WHERE e.created_at >= valid_from AND e.created_at < valid_from + INTERVAL 7 DAY AND (valid_to IS NULL OR e.created_at < valid_to)) AS ea,
    count(*) FILTER (WHERE e.created_at >= valid_from AND e.created_at < valid_from + INTERVAL 7 DAY AND (valid_to IS NULL OR e.created_at < valid_to) AND event_type = 'command_failed') AS fa
  FROM h JOIN raw_access_events e USING (device_id)
  WHERE before_version <> firmware_version
  GROUP BY ALL
)
SELECT from_version, to_version, count(*) AS upgrades,
       CAST(sum(eb) AS BIGINT) AS events_before, CAST(sum(fb) AS BIGINT) AS failures_before, 100.0 * sum(fb) / sum(eb) AS rate_before,
       CAST(sum(ea) AS BIGINT) AS events_after, CAST(sum(fa) AS BIGINT) AS failures_after, 100.0 * sum(fa) / sum(ea) AS rate_after
FROM u WHERE eb > 0 AND ea > 0 GROUP BY from_version, to_version
