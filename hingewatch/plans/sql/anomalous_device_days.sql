-- uses: device_daily_summary
SELECT s.device_id, s.date, s.total_events, st.mean_events, st.std_events
FROM device_daily_summary s
JOIN (SELECT device_id, avg(total_events) AS mean_events, stddev_samp(total_events) AS std_events
      FROM device_daily_summary WHERE device_id IS NOT NULL AND date IS NOT NULL
      GROUP BY device_id HAVING count(*) >= 7) st ON s.device_id = st.device_id
WHERE s.date IS NOT NULL AND s.total_events > st.mean_events + 3 * st.std_events
