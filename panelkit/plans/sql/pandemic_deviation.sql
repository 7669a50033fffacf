-- Lines through the decade's observed cells, extended to 2020 and 2021.
WITH facts AS (
  SELECT DISTINCT nullif(trim(country_name), '') AS a, nullif(trim(country_code), '') AS country_code, nullif(trim(indicator_name), '') AS b,
         nullif(trim(indicator_code), '') AS indicator_code,
         CASE WHEN isnan(x2000) THEN NULL ELSE x2000 END AS x2000, CASE WHEN isnan(x2001) THEN NULL ELSE x2001 END AS x2001,
         CASE WHEN isnan(x2002) THEN NULL ELSE x2002 END AS x2002, CASE WHEN isnan(x2003) THEN NULL ELSE x2003 END AS x2003,
         CASE WHEN isnan(x2004) THEN NULL ELSE x2004 END AS x2004, CASE WHEN isnan(x2005) THEN NULL ELSE x2005 END AS x2005,
         CASE WHEN isnan(x2006) THEN NULL ELSE x2006 END AS x2006, CASE WHEN isnan(x2007) THEN NULL ELSE x2007 END AS x2007,
         CASE WHEN isnan(x2008) THEN NULL ELSE x2008 END AS x2008, CASE WHEN isnan(x2009) THEN NULL ELSE x2009 END AS x2009,
         CASE WHEN isnan(x2010) THEN NULL ELSE x2010 END AS x2010, CASE WHEN isnan(x2011) THEN NULL ELSE x2011 END AS x2011,
         CASE WHEN isnan(x2012) THEN NULL ELSE x2012 END AS x2012, CASE WHEN isnan(x2013) THEN NULL ELSE x2013 END AS x2013,
         CASE WHEN isnan(x2014) THEN NULL ELSE x2014 END AS x2014, CASE WHEN isnan(x2015) THEN NULL ELSE x2015 END AS x2015,
         CASE WHEN isnan(x2016) THEN NULL ELSE x2016 END AS x2016, CASE WHEN isnan(x2017) THEN NULL ELSE x2017 END AS x2017,
         CASE WHEN isnan(x2018) THEN NULL ELSE x2018 END AS x2018, CASE WHEN isnan(x2019) THEN NULL ELSE x2019 END AS x2019,
         CASE WHEN isnan(x2020) THEN NULL ELSE x2020 END AS x2020, CASE WHEN isnan(x2021) THEN NULL ELSE x2021 END AS x2021
  FROM indicator_facts
),
rows AS (
  SELECT row_number() OVER () AS rid, f.*, CASE WHEN f.country_code = 'BRA' THEN 'Brazil' ELSE trim(e.income_group) END AS income_group
  FROM facts f JOIN economies e ON trim(e.country_code) = f.country_code WHERE nullif(trim(e.income_group), '') IS NOT NULL
),
cells AS (
  SELECT rid, income_group, indicator_code, CAST(substr(name, 2) AS INTEGER) AS year, value
  FROM rows UNPIVOT (value FOR name IN (x2010, x2011, x2012, x2013, x2014, x2015, x2016, x2017, x2018, x2019, x2020, x2021))
),
fits AS (
  SELECT rid, regr_slope(value, year - 2010) AS slope, regr_intercept(value, year - 2010) AS start
  FROM cells WHERE year < 2020 GROUP BY rid HAVING count(*) >= 2
)
SELECT income_group, indicator_code, year, count(*) AS n_series, avg(value) AS mean_observed,
       avg(start + slope * (year - 2010)) AS mean_expected, avg(value - (start + slope * (year - 2010))) AS mean_deviation,
       stddev_samp(value - (start + slope * (year - 2010))) AS sd_deviation
FROM cells JOIN fits USING (rid) WHERE year >= 2020 GROUP BY income_group, indicator_code, year
