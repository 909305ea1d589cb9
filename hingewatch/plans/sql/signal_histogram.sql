-- uses: daily_wide
WITH v AS (SELECT avg_signal_strength_dbm AS x FROM daily_wide WHERE avg_signal_strength_dbm IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
binned AS (
  SELECT CASE WHEN b.hi > b.lo THEN least(30, CAST(floor(30 * (v.x - b.lo) / (b.hi - b.lo)) AS BIGINT) + 1)
              ELSE 1 END AS bin, b.lo, b.hi
  FROM v, b)
SELECT CAST(bin AS INTEGER) AS bin,
       CASE WHEN hi > lo THEN lo + (bin - 1) * (hi - lo) / 30 ELSE lo END AS lower,
       CASE WHEN hi > lo THEN lo + bin * (hi - lo) / 30 ELSE lo END AS upper,
       count(*) AS count
FROM binned GROUP BY bin, lo, hi ORDER BY bin
