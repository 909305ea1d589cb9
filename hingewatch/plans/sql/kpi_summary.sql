-- uses: daily_wide
SELECT CAST(coalesce(sum(total_events), 0) AS BIGINT) AS total_events,
       CAST(coalesce(sum(failures), 0) AS BIGINT) AS total_failures,
       CASE WHEN coalesce(sum(total_events), 0) = 0 THEN 0.0
            ELSE 100.0 * sum(failures) / sum(total_events) END AS failure_rate,
       coalesce(100.0 * avg(online_ratio), 0.0) AS avg_online_pct,
       coalesce(avg(avg_battery_pct), 0.0) AS avg_battery_pct
FROM daily_wide
