-- Every present facts cell 2000-2021, codes trimmed, NaN missing, one row per distinct value.
SELECT DISTINCT country_code, indicator_code, CAST(substr(name, 2) AS INTEGER) AS year, v AS value
FROM (
  SELECT nullif(trim(country_code), '') AS country_code, nullif(trim(indicator_code), '') AS indicator_code,
         x2000, x2001, x2002, x2003, x2004, x2005, x2006, x2007, x2008, x2009, x2010, x2011,
         x2012, x2013, x2014, x2015, x2016, x2017, x2018, x2019, x2020, x2021
  FROM indicator_facts
) UNPIVOT (v FOR name IN (x2000, x2001, x2002, x2003, x2004, x2005, x2006, x2007, x2008, x2009, x2010,
                          x2011, x2012, x2013, x2014, x2015, x2016, x2017, x2018, x2019, x2020, x2021))
WHERE NOT isnan(v)
