SELECT income_group, indicator_code, year, avg(value) AS mean, stddev_samp(value) AS sd,
       avg(value) - stddev_samp(value) AS lower, avg(value) + stddev_samp(value) AS upper,
       CAST(CASE income_group WHEN 'Brazil' THEN 1 WHEN 'High income' THEN 2
            WHEN 'Upper middle income' THEN 3 WHEN 'Lower middle income' THEN 4
            WHEN 'Low income' THEN 5 END AS INTEGER) AS position
FROM filled_decade
WHERE indicator_code = 'SE.XPD.TOTL.GD.ZS' AND value IS NOT NULL
GROUP BY income_group, indicator_code, year
