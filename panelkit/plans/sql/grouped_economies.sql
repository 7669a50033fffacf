SELECT country_code, CASE WHEN country_code = 'BRA' THEN 'Brazil' ELSE income_group END AS income_group
FROM (SELECT nullif(trim(country_code), '') AS country_code, nullif(trim(income_group), '') AS income_group
      FROM economies) WHERE income_group IS NOT NULL
