SELECT a.year, CAST(count(*) AS BIGINT) AS n_pairs, regr_slope(b.value, a.value) AS slope,
       regr_intercept(b.value, a.value) AS intercept, power(corr(a.value, b.value), 2) AS r_squared
FROM filled_decade a JOIN filled_decade b ON a.country_code = b.country_code AND a.year = b.year
WHERE a.indicator_code = 'SE.XPD.TOTL.GD.ZS' AND b.indicator_code = 'SE.SEC.NENR'
GROUP BY a.year HAVING count(*) >= 2
