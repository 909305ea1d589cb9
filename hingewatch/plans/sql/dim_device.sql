SELECT device_id AS device_key, device_id, household_id, device_type, model, firmware_version,
       CAST(installed_at AS DATE) AS installed_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY device_id
      ORDER BY CAST(installed_at AS DATE) DESC NULLS FIRST, installed_at DESC NULLS LAST,
               firmware_version DESC NULLS LAST, model DESC NULLS LAST,
               device_type DESC NULLS LAST, household_id DESC NULLS LAST) AS rn
  FROM raw_devices) ranked
WHERE rn = 1
