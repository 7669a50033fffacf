SELECT country_code, income_group, indicator_code, year, value, observed FROM filled_decade
