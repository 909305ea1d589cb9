-- uses: dim_device, dim_household
WITH r AS (
  SELECT device_id, reported_at AS t, bool_and(is_online) AS online FROM raw_device_health
  WHERE device_id IS NOT NULL AND reported_at IS NOT NULL AND is_online IS NOT NULL GROUP BY ALL
), n AS (
  SELECT *, min(CASE WHEN online THEN t END) OVER (
    PARTITION BY device_id ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS back FROM r
), p AS (
  SELECT region, since, back
  FROM (SELECT device_id, min(t) AS since, back FROM n WHERE NOT online GROUP BY device_id, back)
  JOIN (SELECT DISTINCT device_id, region FROM dim_device JOIN dim_household USING (household_id) WHERE region IS NOT NULL)
    USING (device_id)
), i AS (
  SELECT region, since AS moment FROM p
  UNION SELECT region, unnest(generate_series(date_trunc('day', min(since)), (SELECT max(t) FROM r), INTERVAL 1 DAY)) FROM p GROUP BY region
), c AS (
  SELECT i.region, CAST(moment AS DATE) AS day, moment, count(*) AS offline
  FROM i JOIN p ON p.region = i.region AND since <= moment AND (back IS NULL OR moment < back) GROUP BY ALL
)
SELECT region, day, max(offline) AS peak_offline, arg_max(moment, (offline, -epoch_us(moment))) AS peak_at FROM c GROUP BY region, day
