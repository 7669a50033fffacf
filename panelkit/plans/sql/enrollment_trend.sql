SELECT income_group, indicator_code,
       CASE indicator_code WHEN 'SE.PRM.NENR' THEN 'Primary Education'
                           WHEN 'SE.SEC.NENR' THEN 'Secondary Education'
                           WHEN 'SE.TER.ENRR' THEN 'Tertiary Education' END AS label,
       year, avg(value) AS mean, stddev_samp(value) AS sd,
       avg(value) - stddev_samp(value) AS lower, avg(value) + stddev_samp(value) AS upper,
       CAST(CASE income_group WHEN 'Brazil' THEN 1 WHEN 'High income' THEN 2
            WHEN 'Upper middle income' THEN 3 WHEN 'Lower middle income' THEN 4
            WHEN 'Low income' THEN 5 END AS INTEGER) AS position
FROM filled_recent
WHERE indicator_code IN ('SE.PRM.NENR', 'SE.SEC.NENR', 'SE.TER.ENRR')
GROUP BY income_group, indicator_code, year
