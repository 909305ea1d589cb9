-- uses: events_wide
SELECT event_type, count(*) AS count,
       count(*) / sum(count(*)) OVER () AS share
FROM events_wide WHERE event_type IS NOT NULL
GROUP BY event_type ORDER BY count DESC, event_type
