-- uses: daily_health
SELECT device_id, count(*) AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       max(date) AS last_date
FROM (SELECT device_id, date, CAST(date_diff('day', DATE '2026-02-01', CAST(date AS DATE)) AS DOUBLE) AS x,
             avg_battery_pct AS y
      FROM daily_health WHERE device_id IS NOT NULL AND date IS NOT NULL AND avg_battery_pct IS NOT NULL) p
GROUP BY device_id HAVING count(*) >= 5
