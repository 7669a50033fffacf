-- Each cleaned row's latest present value in 2015-2019; rows without one left out.
SELECT * FROM (
  SELECT country_code, income_group, indicator_code,
         coalesce(x2019, x2018, x2017, x2016, x2015) AS value
  FROM clean_panel
) WHERE value IS NOT NULL
