-- Count, mean and sample sd of filled decade values per group, indicator and year.
SELECT income_group, indicator_code, year, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd
FROM filled_decade WHERE value IS NOT NULL
GROUP BY income_group, indicator_code, year
