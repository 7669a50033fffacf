SELECT country_code, income_group, indicator_code, year, value, abs_change FROM yoy_changes
