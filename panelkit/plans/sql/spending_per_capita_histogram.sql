WITH v AS (
  SELECT s.income_group, s.value / 100 * g.value AS value
  FROM filled_decade s
  JOIN filled_decade g ON s.country_code = g.country_code AND s.year = g.year
  WHERE s.indicator_code = 'SE.XPD.TOTL.GD.ZS' AND g.indicator_code = 'NY.GDP.PCAP.KD'
    AND s.year = 2019 AND s.income_group IN ('Brazil', 'High income')
), b AS (
  SELECT CAST(floor(min(value) / 200 + 0.5) AS BIGINT) AS kmin,
         CAST(ceil(max(value) / 200 - 0.5 - 1e-8) AS BIGINT) AS kmax FROM v
), k AS (
  SELECT greatest(CAST(ceil(value / 200 - 0.5 - 1e-8) AS BIGINT), (SELECT kmin FROM b)) AS bin FROM v
), bins AS (
  SELECT unnest(range(kmin, greatest(kmin, kmax) + 1)) AS bin FROM b WHERE kmin IS NOT NULL
)
SELECT bins.bin AS bin, bins.bin * 200.0 AS bin_center, (bins.bin - 0.5) * 200.0 AS bin_lower,
       (bins.bin + 0.5) * 200.0 AS bin_upper, CAST(count(k.bin) AS BIGINT) AS n,
       (SELECT max(value) FROM v WHERE income_group = 'Brazil') AS focal_value
FROM bins LEFT JOIN k ON bins.bin = k.bin
GROUP BY bins.bin
