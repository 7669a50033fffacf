WITH v AS (
  SELECT income_group, value FROM filled_recent
  WHERE indicator_code = 'SE.SEC.NENR' AND year = 2019
    AND income_group IN ('Brazil', 'Upper middle income')
), b AS (
  SELECT CAST(floor(min(value) / 5 + 0.5) AS BIGINT) AS kmin,
         CAST(ceil(max(value) / 5 - 0.5 - 1e-8) AS BIGINT) AS kmax FROM v
), k AS (
  SELECT greatest(CAST(ceil(value / 5 - 0.5 - 1e-8) AS BIGINT), (SELECT kmin FROM b)) AS bin FROM v
), bins AS (
  SELECT unnest(range(kmin, greatest(kmin, kmax) + 1)) AS bin FROM b WHERE kmin IS NOT NULL
)
SELECT bins.bin AS bin, bins.bin * 5.0 AS bin_center, (bins.bin - 0.5) * 5.0 AS bin_lower,
       (bins.bin + 0.5) * 5.0 AS bin_upper, CAST(count(k.bin) AS BIGINT) AS n,
       (SELECT max(value) FROM v WHERE income_group = 'Brazil') AS focal_value
FROM bins LEFT JOIN k ON bins.bin = k.bin
GROUP BY bins.bin
