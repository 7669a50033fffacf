SELECT s.topic, CAST(count(DISTINCT l.indicator_code) AS BIGINT) AS n_indicators,
       CAST(count(DISTINCT l.rid) AS BIGINT) AS n_series, CAST(count(*) AS BIGINT) AS n_cells,
       CAST(floor(100 * count(*) FILTER (WHERE l.value IS NULL) / count(*)) AS BIGINT) AS missing_percent
FROM long_decade l
LEFT JOIN (SELECT nullif(trim(series_code), '') AS series_code, nullif(trim(topic), '') AS topic
           FROM indicator_series) s ON l.indicator_code = s.series_code
GROUP BY s.topic
