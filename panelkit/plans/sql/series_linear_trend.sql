SELECT country_code, income_group, indicator_code, CAST(count(*) AS BIGINT) AS n_obs,
       regr_slope(value, year) AS slope,
       avg(value) + regr_slope(value, year) * (2010 - avg(year)) AS value_2010
FROM long_decade WHERE value IS NOT NULL
GROUP BY rid, country_code, income_group, indicator_code HAVING count(*) >= 2
