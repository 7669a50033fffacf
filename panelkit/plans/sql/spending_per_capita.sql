SELECT s.country_code, s.year, s.income_group, s.value AS gdp_percent, g.value AS gdp_per_capita,
       s.value / 100 * g.value AS gdp_spent_per_capita
FROM filled_decade s
JOIN filled_decade g ON s.country_code = g.country_code AND s.year = g.year
WHERE s.indicator_code = 'SE.XPD.TOTL.GD.ZS' AND g.indicator_code = 'NY.GDP.PCAP.KD'
  AND s.value IS NOT NULL AND g.value IS NOT NULL
