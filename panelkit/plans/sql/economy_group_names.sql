SELECT nullif(trim(country_code), '') AS country_code, nullif(trim(income_group), '') AS group_name FROM economies
