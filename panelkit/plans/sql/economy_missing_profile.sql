SELECT country_code, income_group, CAST(count(DISTINCT rid) AS BIGINT) AS n_series, CAST(count(*) AS BIGINT) AS n_cells,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_missing,
       CAST(floor(100 * count(*) FILTER (WHERE value IS NULL) / count(*)) AS BIGINT) AS missing_percent
FROM long_decade GROUP BY country_code, income_group
