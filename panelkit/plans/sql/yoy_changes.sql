-- Filled decade values with the absolute change from the previous year of the same row.
SELECT * FROM (
  SELECT country_code, income_group, indicator_code, year, value,
         abs(value - lag(value) OVER (PARTITION BY rid ORDER BY year)) AS abs_change
  FROM filled_decade
) WHERE year >= 2011
