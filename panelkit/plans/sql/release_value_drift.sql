WITH old AS (
  SELECT country_code, indicator_code, year, max(value) AS old_value
  FROM base_cells GROUP BY ALL HAVING count(*) = 1
), d AS (
  SELECT w.indicator_code, w.value - o.old_value AS delta
  FROM release_winners w JOIN old o USING (country_code, indicator_code, year)
  WHERE w.action = 'upsert' AND w.value IS NOT NULL
)
SELECT indicator_code, CAST(count(*) AS BIGINT) AS n_cells, avg(abs(delta)) AS mean_abs_change,
       max(abs(delta)) AS max_abs_change, CAST(count(*) FILTER (WHERE delta > 0) AS BIGINT) AS n_up,
       CAST(count(*) FILTER (WHERE delta < 0) AS BIGINT) AS n_down
FROM d GROUP BY indicator_code
