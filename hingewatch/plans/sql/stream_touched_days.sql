-- uses: stream_events, stream_health
SELECT coalesce(e.day, h.day) AS day, coalesce(e.n, 0) AS event_rows, coalesce(h.n, 0) AS health_rows
FROM (SELECT CAST(created_at AS DATE) AS day, count(*) AS n FROM stream_events
      WHERE created_at IS NOT NULL GROUP BY 1) e
FULL JOIN (SELECT CAST(reported_at AS DATE) AS day, count(*) AS n FROM stream_health
           WHERE reported_at IS NOT NULL GROUP BY 1) h ON e.day = h.day
