-- uses: device_daily_summary
SELECT CAST(row_number() OVER (ORDER BY failures DESC, device_id) AS INTEGER) AS rank,
       device_id, failures, total_events, 100.0 * failures / total_events AS failure_rate
FROM (SELECT device_id, CAST(sum(failures) AS BIGINT) AS failures,
             CAST(sum(total_events) AS BIGINT) AS total_events
      FROM device_daily_summary WHERE device_id IS NOT NULL GROUP BY device_id) d
ORDER BY failures DESC, device_id LIMIT 20
