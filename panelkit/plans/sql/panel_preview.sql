SELECT CAST(row_number() OVER (ORDER BY country_code, indicator_code, x2010 NULLS FIRST, x2011 NULLS FIRST,
         x2012 NULLS FIRST, x2013 NULLS FIRST, x2014 NULLS FIRST, x2015 NULLS FIRST, x2016 NULLS FIRST,
         x2017 NULLS FIRST, x2018 NULLS FIRST, x2019 NULLS FIRST) AS INTEGER) AS position, *
FROM clean_panel
QUALIFY position <= 6
