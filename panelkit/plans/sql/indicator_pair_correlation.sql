SELECT a.year, CAST(count(*) AS BIGINT) AS n_pairs, corr(a.value, b.value) AS pearson
FROM filled_decade a JOIN filled_decade b ON a.country_code = b.country_code AND a.year = b.year
WHERE a.indicator_code = 'SE.XPD.TOTL.GD.ZS' AND b.indicator_code = 'SE.SEC.NENR'
GROUP BY a.year
