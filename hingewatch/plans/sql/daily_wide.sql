-- uses: device_daily_summary, dim_device, dim_household
SELECT s.*, d.device_type, d.model, d.firmware_version, h.region
FROM device_daily_summary s
JOIN dim_device d ON s.device_id = d.device_id
JOIN dim_household h ON d.household_id = h.household_id
