-- uses: device_daily_summary
WITH days AS (
  SELECT DISTINCT device_id, CAST(date AS DATE) AS day FROM device_daily_summary
  WHERE device_id IS NOT NULL AND date IS NOT NULL AND failures > 0),
runs AS (
  SELECT device_id, count(*) AS days, min(day) AS streak_start, max(day) AS streak_end
  FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY device_id ORDER BY day) AS INTEGER) AS island
        FROM days) i
  GROUP BY device_id, island)
SELECT device_id, days AS longest_streak_days, streak_start, streak_end FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY days DESC, streak_start) AS rn FROM runs) r
WHERE rn = 1
