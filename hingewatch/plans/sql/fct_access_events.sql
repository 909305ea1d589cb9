-- uses: dim_device, dim_household
SELECT e.event_id, e.created_at AS event_ts, e.device_id, d.device_key, d.household_id,
       h.household_key, e.user_id, e.event_type, e.trigger_source, e.lat, e.lon,
       d.device_type, d.model, d.firmware_version, h.region, h.timezone
FROM raw_access_events e
LEFT JOIN dim_device d ON e.device_id = d.device_id
LEFT JOIN dim_household h ON d.household_id = h.household_id
