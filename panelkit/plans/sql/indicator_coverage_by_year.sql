SELECT indicator_code, year,
       CAST(count(DISTINCT country_code) FILTER (WHERE observed) AS BIGINT) AS n_observed,
       CAST(count(DISTINCT country_code) FILTER (WHERE value IS NOT NULL) AS BIGINT) AS n_filled,
       CAST(count(*) AS BIGINT) AS n_series
FROM filled_decade GROUP BY indicator_code, year
