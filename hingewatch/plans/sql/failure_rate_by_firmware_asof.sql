-- uses: device_history_scd2
SELECT firmware_version, CAST(count(*) FILTER (WHERE event_type = 'command_failed') AS BIGINT) AS failures,
       CAST(count(*) AS BIGINT) AS total_events,
       100.0 * count(*) FILTER (WHERE event_type = 'command_failed') / count(*) AS failure_rate
FROM (
  SELECT e.event_type, h.firmware_version,
         row_number() OVER (PARTITION BY e.rid ORDER BY h.valid_from DESC, h.pos DESC) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM raw_access_events
        WHERE device_id IS NOT NULL AND created_at IS NOT NULL) e
  JOIN (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY valid_from, firmware_version NULLS LAST,
               model NULLS LAST, device_type NULLS LAST, household_id NULLS LAST) AS pos
        FROM device_history_scd2) h
    ON h.device_id = e.device_id AND h.valid_from <= e.created_at) m
WHERE rn = 1 AND firmware_version IS NOT NULL
GROUP BY firmware_version
