SELECT CAST(floor(100 * sum(CASE WHEN v IS NULL THEN 1 ELSE 0 END) / count(*)) AS BIGINT) AS missing_percent
FROM (SELECT * FROM clean_panel WHERE indicator_code = 'SL.TLF.0714.ZS') UNPIVOT INCLUDE NULLS (v FOR name IN (x2010, x2011, x2012, x2013, x2014, x2015, x2016, x2017, x2018, x2019))
