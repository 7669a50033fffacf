SELECT CAST(floor(sum(CASE WHEN v IS NULL THEN 1 ELSE 0 END) / count(*) * 100) AS BIGINT) AS missing_percent
FROM (SELECT * FROM clean_panel
                             WHERE indicator_code IN ('SE.PRM.NENR', 'SE.SEC.NENR', 'SE.TER.ENRR')) UNPIVOT INCLUDE NULLS (v FOR name IN (x2015, x2016, x2017, x2018, x2019))
