-- uses: dim_device
SELECT model, firmware_version, count(*) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
FROM dim_device WHERE model IS NOT NULL AND firmware_version IS NOT NULL
GROUP BY model, firmware_version
