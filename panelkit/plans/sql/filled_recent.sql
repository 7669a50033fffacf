-- Every cleaned row cut to 2015-2019, then gap-filled within those years only.
-- Rows with no value in the span are left out.
SELECT * FROM (
  SELECT rid, country_code, income_group, indicator_code, year,
         coalesce(last_value(value IGNORE NULLS) OVER (PARTITION BY rid ORDER BY year
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(value IGNORE NULLS) OVER (PARTITION BY rid ORDER BY year
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS value
  FROM (
    SELECT rid, country_code, income_group, indicator_code,
           CAST(substr(name, 2) AS INTEGER) AS year, value
    FROM (SELECT row_number() OVER () AS rid, * FROM clean_panel) UNPIVOT INCLUDE NULLS (value FOR name IN (x2015, x2016, x2017, x2018, x2019))
  )
) WHERE value IS NOT NULL
