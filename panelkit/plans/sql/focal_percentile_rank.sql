WITH v AS (SELECT indicator_code, year, income_group, value FROM filled_decade
           WHERE income_group IN ('Brazil', 'Upper middle income') AND value IS NOT NULL),
f AS (SELECT indicator_code, year, avg(value) AS focal_value FROM v WHERE income_group = 'Brazil'
      GROUP BY indicator_code, year)
SELECT f.indicator_code, f.year, f.focal_value, CAST(count(*) AS BIGINT) AS n_peers,
       CAST(count(*) FILTER (WHERE v.value < f.focal_value) AS BIGINT) AS n_below,
       CAST(count(*) FILTER (WHERE v.value = f.focal_value) AS BIGINT) AS n_equal,
       100.0 * (count(*) FILTER (WHERE v.value < f.focal_value)
                + 0.5 * count(*) FILTER (WHERE v.value = f.focal_value)) / count(*) AS percentile
FROM f JOIN v USING (indicator_code, year)
GROUP BY f.indicator_code, f.year, f.focal_value
