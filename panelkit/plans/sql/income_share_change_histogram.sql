WITH v AS (SELECT abs_change AS value FROM income_share_changes WHERE abs_change IS NOT NULL),
b AS (
  SELECT CAST(floor(min(value) / 0.025 + 0.5) AS BIGINT) AS kmin,
         CAST(ceil(max(value) / 0.025 - 0.5 - 1e-8) AS BIGINT) AS kmax FROM v
), k AS (
  SELECT greatest(CAST(ceil(value / 0.025 - 0.5 - 1e-8) AS BIGINT), (SELECT kmin FROM b)) AS bin FROM v
), bins AS (
  SELECT unnest(range(kmin, greatest(kmin, kmax) + 1)) AS bin FROM b WHERE kmin IS NOT NULL
)
SELECT bins.bin AS bin, bins.bin * CAST(0.025 AS DOUBLE) AS bin_center, (bins.bin - 0.5) * CAST(0.025 AS DOUBLE) AS bin_lower,
       (bins.bin + 0.5) * CAST(0.025 AS DOUBLE) AS bin_upper, CAST(count(k.bin) AS BIGINT) AS n
FROM bins LEFT JOIN k ON bins.bin = k.bin
GROUP BY bins.bin
