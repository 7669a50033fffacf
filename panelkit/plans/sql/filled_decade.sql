-- Every cleaned row gap-filled over 2010-2019 with windows over its own cells:
-- latest earlier value, else earliest later value. One row per row and year.
SELECT rid, country_code, income_group, indicator_code, year, observed,
       coalesce(last_value(value IGNORE NULLS) OVER (PARTITION BY rid ORDER BY year
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(value IGNORE NULLS) OVER (PARTITION BY rid ORDER BY year
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS value
FROM (
  SELECT rid, country_code, income_group, indicator_code,
         CAST(substr(name, 2) AS INTEGER) AS year, value, value IS NOT NULL AS observed
  FROM (SELECT row_number() OVER () AS rid, * FROM clean_panel) UNPIVOT INCLUDE NULLS (value FOR name IN (x2010, x2011, x2012, x2013, x2014, x2015, x2016, x2017, x2018, x2019))
)
