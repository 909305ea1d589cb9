-- uses: events_wide
SELECT trigger_source, count(*) AS count,
       count(*) / sum(count(*)) OVER () AS share
FROM events_wide WHERE trigger_source IS NOT NULL
GROUP BY trigger_source ORDER BY count DESC, trigger_source
