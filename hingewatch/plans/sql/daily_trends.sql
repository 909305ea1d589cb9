-- uses: daily_wide
SELECT date, CAST(sum(opens) AS BIGINT) AS opens, CAST(sum(closes) AS BIGINT) AS closes,
       CAST(sum(failures) AS BIGINT) AS failures, CAST(sum(total_events) AS BIGINT) AS total_events
FROM daily_wide WHERE date IS NOT NULL GROUP BY date ORDER BY date
