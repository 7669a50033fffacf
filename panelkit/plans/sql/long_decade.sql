-- Every cleaned row unpivoted to its ten decade cells, missing cells kept.
SELECT rid, country_code, income_group, indicator_code, CAST(substr(name, 2) AS INTEGER) AS year, v AS value
FROM (SELECT row_number() OVER () AS rid, * FROM clean_panel)
UNPIVOT INCLUDE NULLS (v FOR name IN (x2010, x2011, x2012, x2013, x2014, x2015, x2016, x2017, x2018, x2019))
