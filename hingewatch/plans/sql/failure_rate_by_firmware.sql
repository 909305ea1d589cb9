-- uses: daily_wide
SELECT firmware_version, CAST(sum(failures) AS BIGINT) AS failures,
       CAST(sum(total_events) AS BIGINT) AS total_events,
       100.0 * sum(failures) / sum(total_events) AS failure_rate
FROM daily_wide WHERE firmware_version IS NOT NULL GROUP BY firmware_version
