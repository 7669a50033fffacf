SELECT nullif(trim(country_code), '') AS country_code, nullif(trim(indicator_code), '') AS indicator_code,
       CASE WHEN isnan(x2010) THEN NULL ELSE x2010 END AS x2010, CASE WHEN isnan(x2011) THEN NULL ELSE x2011 END AS x2011,
       CASE WHEN isnan(x2012) THEN NULL ELSE x2012 END AS x2012, CASE WHEN isnan(x2013) THEN NULL ELSE x2013 END AS x2013,
       CASE WHEN isnan(x2014) THEN NULL ELSE x2014 END AS x2014, CASE WHEN isnan(x2015) THEN NULL ELSE x2015 END AS x2015,
       CASE WHEN isnan(x2016) THEN NULL ELSE x2016 END AS x2016, CASE WHEN isnan(x2017) THEN NULL ELSE x2017 END AS x2017,
       CASE WHEN isnan(x2018) THEN NULL ELSE x2018 END AS x2018, CASE WHEN isnan(x2019) THEN NULL ELSE x2019 END AS x2019
FROM indicator_facts
