WITH points AS (
  SELECT DISTINCT user_id, created_at, lat, lon FROM raw_access_events
  WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND NOT isnan(lat) AND NOT isnan(lon) AND NOT (lat = 0 AND lon = 0)),
moves AS (
  SELECT user_id, created_at AS from_ts, lat AS from_lat, lon AS from_lon,
         lead(created_at) OVER w AS to_ts, lead(lat) OVER w AS to_lat, lead(lon) OVER w AS to_lon
  FROM points WINDOW w AS (PARTITION BY user_id ORDER BY created_at, lat, lon)),
measured AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1.0, power(sin(radians(to_lat - from_lat) / 2), 2)
           + cos(radians(from_lat)) * cos(radians(to_lat)) * power(sin(radians(to_lon - from_lon) / 2), 2)))) AS km,
         date_diff('microsecond', from_ts, to_ts) / 1e6 AS seconds
  FROM moves WHERE to_ts IS NOT NULL)
SELECT * FROM measured WHERE km * 3600 > 900 * seconds
