-- uses: daily_wide
SELECT DISTINCT dimension, value FROM (
  SELECT 'region' AS dimension, region AS value FROM daily_wide
  UNION ALL SELECT 'model', model FROM daily_wide
  UNION ALL SELECT 'device_type', device_type FROM daily_wide) o
WHERE value IS NOT NULL
ORDER BY dimension, value
