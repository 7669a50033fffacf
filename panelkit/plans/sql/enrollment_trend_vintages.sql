-- Every month's cells from the releases up to its end, merged month by month.
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', released_at) AS DATE) AS vintage FROM release_feed),
codes AS (SELECT unnest(['SE.PRM.NENR', 'SE.SEC.NENR', 'SE.TER.ENRR']) AS indicator_code),
winners AS (
  SELECT m.vintage, r.country_code, r.indicator_code, r.year,
         arg_max(CASE WHEN r.action = 'upsert' THEN {'v': r.value} ELSE {'v': NULL} END, (r.released_at, r.release_id)).v AS value
  FROM months m JOIN release_feed r ON r.released_at < m.vintage + INTERVAL 1 MONTH
  WHERE r.indicator_code IN (SELECT indicator_code FROM codes) AND r.year BETWEEN 2015 AND 2019
  GROUP BY ALL
),
cells AS (
  SELECT vintage, country_code, indicator_code, year, value FROM winners WHERE value IS NOT NULL
  UNION ALL
  SELECT m.vintage, b.country_code, b.indicator_code, b.year, b.value
  FROM months m CROSS JOIN base_cells b
  WHERE b.indicator_code IN (SELECT indicator_code FROM codes) AND b.year BETWEEN 2015 AND 2019
    AND NOT EXISTS (SELECT 1 FROM winners w WHERE w.vintage = m.vintage AND w.country_code = b.country_code
                    AND w.indicator_code = b.indicator_code AND w.year = b.year)
),
series AS (
  SELECT c.vintage, c.country_code, c.indicator_code,
         CASE WHEN c.country_code = 'BRA' THEN 'Brazil' ELSE any_value(nullif(trim(e.income_group), '')) END AS income_group
  FROM cells c JOIN economies e ON trim(e.country_code) = c.country_code AND nullif(trim(e.income_group), '') IS NOT NULL
  GROUP BY c.vintage, c.country_code, c.indicator_code
),
grid AS (
  SELECT s.vintage, s.country_code, s.indicator_code, s.income_group, y.year, avg(c.value) AS value
  FROM series s CROSS JOIN (SELECT CAST(unnest(range(2015, 2020)) AS INTEGER) AS year) y
  LEFT JOIN cells c ON c.vintage = s.vintage AND c.country_code = s.country_code
                   AND c.indicator_code = s.indicator_code AND c.year = y.year
  GROUP BY ALL
),
filled AS (
  SELECT vintage, income_group, indicator_code, year, country_code,
         coalesce(last_value(value IGNORE NULLS) OVER (PARTITION BY vintage, country_code, indicator_code ORDER BY year
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(value IGNORE NULLS) OVER (PARTITION BY vintage, country_code, indicator_code ORDER BY year
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS value
  FROM grid
)
SELECT vintage, income_group, indicator_code, year, count(DISTINCT country_code) AS n_economies, avg(value) AS mean,
       stddev_samp(value) AS sd, avg(value) - stddev_samp(value) AS lower, avg(value) + stddev_samp(value) AS upper
FROM filled GROUP BY vintage, income_group, indicator_code, year
