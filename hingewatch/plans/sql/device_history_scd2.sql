SELECT device_id, household_id, device_type, model, firmware_version,
       installed_at AS valid_from, lead(installed_at) OVER w AS valid_to,
       lead(installed_at) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM raw_devices WHERE device_id IS NOT NULL AND installed_at IS NOT NULL) r
WINDOW w AS (PARTITION BY device_id ORDER BY installed_at, firmware_version NULLS LAST, model NULLS LAST,
             device_type NULLS LAST, household_id NULLS LAST)
