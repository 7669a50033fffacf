SELECT country_code, income_group, indicator_code,
       CAST(x2010 IS NULL AS INTEGER) + CAST(x2011 IS NULL AS INTEGER) + CAST(x2012 IS NULL AS INTEGER)
       + CAST(x2013 IS NULL AS INTEGER) + CAST(x2014 IS NULL AS INTEGER) + CAST(x2015 IS NULL AS INTEGER)
       + CAST(x2016 IS NULL AS INTEGER) + CAST(x2017 IS NULL AS INTEGER) + CAST(x2018 IS NULL AS INTEGER)
       + CAST(x2019 IS NULL AS INTEGER) AS n_missing
FROM clean_panel
