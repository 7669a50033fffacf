SELECT income_group, year, avg(v) AS mean, stddev_samp(v) AS sd,
       avg(v) - stddev_samp(v) AS lower, avg(v) + stddev_samp(v) AS upper,
       CAST(CASE income_group WHEN 'Brazil' THEN 1 WHEN 'High income' THEN 2
            WHEN 'Upper middle income' THEN 3 WHEN 'Lower middle income' THEN 4
            WHEN 'Low income' THEN 5 END AS INTEGER) AS position
FROM (
  SELECT s.income_group, s.year, s.value / 100 * g.value AS v
  FROM filled_decade s
  JOIN filled_decade g ON s.country_code = g.country_code AND s.year = g.year
  WHERE s.indicator_code = 'SE.XPD.TOTL.GD.ZS' AND g.indicator_code = 'NY.GDP.PCAP.KD'
)
GROUP BY income_group, year
