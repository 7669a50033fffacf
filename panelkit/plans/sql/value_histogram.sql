WITH v AS (
  SELECT income_group, value FROM filled_decade
  WHERE indicator_code = 'SP.POP.TOTL' AND year = 2019 AND value IS NOT NULL
    AND income_group IN ('Brazil', 'High income', 'Upper middle income', 'Lower middle income', 'Low income')
), b AS (
  SELECT CAST(floor(min(value) / 1000000 + 0.5) AS BIGINT) AS kmin,
         CAST(ceil(max(value) / 1000000 - 0.5 - 1e-8) AS BIGINT) AS kmax FROM v
), k AS (
  SELECT greatest(CAST(ceil(value / 1000000 - 0.5 - 1e-8) AS BIGINT), (SELECT kmin FROM b)) AS bin FROM v
), bins AS (
  SELECT unnest(range(kmin, greatest(kmin, kmax) + 1)) AS bin FROM b WHERE kmin IS NOT NULL
)
SELECT bins.bin AS bin, bins.bin * 1000000.0 AS bin_center, (bins.bin - 0.5) * 1000000.0 AS bin_lower,
       (bins.bin + 0.5) * 1000000.0 AS bin_upper, CAST(count(k.bin) AS BIGINT) AS n,
       (SELECT avg(value) FROM v WHERE income_group = 'Brazil') AS focal_value
FROM bins LEFT JOIN k ON bins.bin = k.bin
GROUP BY bins.bin
