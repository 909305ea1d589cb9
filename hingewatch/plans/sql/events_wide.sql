-- uses: fct_access_events, dim_device, dim_household
SELECT f.event_id, f.device_id, f.event_ts, f.event_type, f.trigger_source,
       d.device_type, d.model, d.firmware_version, h.region, CAST(f.event_ts AS DATE) AS event_date
FROM fct_access_events f
JOIN dim_device d ON f.device_id = d.device_id
JOIN dim_household h ON d.household_id = h.household_id
