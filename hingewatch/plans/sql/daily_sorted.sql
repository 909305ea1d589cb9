-- uses: daily_wide
SELECT * FROM daily_wide ORDER BY date DESC NULLS FIRST
