-- uses: daily_wide
SELECT CAST(min(date) AS DATE) AS min_date, CAST(max(date) AS DATE) AS max_date FROM daily_wide
