-- uses: dim_device
SELECT d.device_id, d.household_id, count(*) AS events
FROM dim_device d JOIN raw_access_events e ON e.device_id = d.device_id
WHERE d.household_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_households h WHERE h.household_id = d.household_id)
GROUP BY d.device_id, d.household_id
