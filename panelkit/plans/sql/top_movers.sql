SELECT indicator_code, CAST(rank AS INTEGER) AS rank, country_code, income_group, value, abs_change FROM (
  SELECT *, row_number() OVER (PARTITION BY indicator_code
                               ORDER BY abs_change DESC NULLS LAST, country_code, value) AS rank
  FROM yoy_changes WHERE year = 2019
) WHERE rank <= 10
