-- uses: dim_device, dim_household, fct_access_events, device_daily_summary, daily_wide
WITH days AS (
  SELECT CAST(created_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS raw_events,
         CAST(count(*) FILTER (WHERE device_id IS NULL OR device_id NOT IN (
           SELECT device_id FROM dim_device WHERE household_id IN (SELECT household_id FROM dim_household))) AS BIGINT)
           AS unknown_events
  FROM raw_access_events GROUP BY 1),
totals AS (
  SELECT day, raw_events, unknown_events,
    (SELECT CAST(count(*) AS BIGINT) FROM fct_access_events f
     WHERE CAST(f.event_ts AS DATE) IS NOT DISTINCT FROM days.day) AS fact_events,
    (SELECT CAST(coalesce(sum(total_events), 0) AS BIGINT) FROM device_daily_summary s
     WHERE CAST(s.date AS DATE) IS NOT DISTINCT FROM days.day) AS summary_events,
    (SELECT CAST(coalesce(sum(total_events), 0) AS BIGINT) FROM daily_wide w
     WHERE CAST(w.date AS DATE) IS NOT DISTINCT FROM days.day) AS dashboard_events
  FROM days)
SELECT *, dashboard_events - (raw_events - unknown_events) AS multiplied_events FROM totals
