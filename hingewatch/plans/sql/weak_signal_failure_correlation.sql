-- uses: device_daily_summary
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson
FROM (SELECT avg_signal_strength_dbm AS x, CAST(failures AS DOUBLE) / total_events AS y
      FROM device_daily_summary
      WHERE device_id IS NOT NULL AND date IS NOT NULL AND avg_signal_strength_dbm IS NOT NULL) p
