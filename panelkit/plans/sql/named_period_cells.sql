SELECT country_code, income_group, indicator_code, year, value FROM long_decade
