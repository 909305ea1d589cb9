-- uses: daily_wide
SELECT model, CAST(sum(failures) AS BIGINT) AS failures, CAST(sum(total_events) AS BIGINT) AS total_events,
       100.0 * sum(failures) / sum(total_events) AS failure_rate
FROM daily_wide
WHERE model IS NOT NULL AND device_type = 'garage_door'
  AND CAST(date AS DATE) BETWEEN DATE '2026-02-15' AND DATE '2026-02-21'
GROUP BY model
