SELECT release_id, country_code, indicator_code, year, reason FROM (
  SELECT r.release_id, r.country_code, r.indicator_code, r.year,
         CASE WHEN e.country_code IS NULL THEN 'unknown_economy'
              WHEN s.series_code IS NULL THEN 'unknown_indicator'
              WHEN r.action = 'upsert' AND r.value IS NULL THEN 'null_upsert' END AS reason
  FROM (SELECT DISTINCT ON (release_id) * FROM observation_releases) r
  LEFT JOIN (SELECT DISTINCT nullif(trim(country_code), '') AS country_code FROM economies) e
         ON trim(r.country_code) = e.country_code
  LEFT JOIN (SELECT DISTINCT nullif(trim(series_code), '') AS series_code FROM indicator_series) s
         ON upper(trim(r.indicator_code)) = s.series_code
) WHERE reason IS NOT NULL
