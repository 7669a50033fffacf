SELECT income_group, indicator_code, year, mean,
       abs(mean - lag(mean) OVER (PARTITION BY income_group, indicator_code ORDER BY year)) AS abs_change
FROM group_trend_decade
