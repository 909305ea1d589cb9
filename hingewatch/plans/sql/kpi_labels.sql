-- uses: kpi_summary
SELECT format('{:,}', total_events) AS total_events_label,
       printf('%.2f', round(failure_rate, 2)) || '%' AS failure_rate_label,
       format('{:,}', total_failures) || ' failures' AS failures_label,
       printf('%.1f', round(avg_online_pct, 1)) || '%' AS avg_online_label,
       printf('%.1f', round(avg_battery_pct, 1)) || '%' AS avg_battery_label
FROM kpi_summary
