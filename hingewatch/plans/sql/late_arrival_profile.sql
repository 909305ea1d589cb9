-- uses: stream_events, stream_health
SELECT topic,
       CASE WHEN lateness < 0 THEN 'early' WHEN lateness < 60 THEN 'under_1m'
            WHEN lateness < 3600 THEN '1m_to_1h' WHEN lateness < 86400 THEN '1h_to_1d'
            ELSE '1d_plus' END AS bucket,
       count(*) AS messages, max(lateness) AS max_lateness_s
FROM (SELECT 'access-events' AS topic, epoch_us(msg_timestamp - created_at) / 1000000.0 AS lateness
      FROM stream_events WHERE created_at IS NOT NULL
      UNION ALL
      SELECT 'device-health', epoch_us(msg_timestamp - reported_at) / 1000000.0
      FROM stream_health WHERE reported_at IS NOT NULL) l
GROUP BY 1, 2
