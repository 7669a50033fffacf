SELECT w.country_code, w.indicator_code, w.year, w.release_id, w.action,
       CASE WHEN w.action = 'delete' THEN NULL ELSE w.value END AS value, w.released_at,
       CAST(n.n_releases AS BIGINT) AS n_releases
FROM release_winners w
JOIN (SELECT country_code, indicator_code, year, count(DISTINCT release_id) AS n_releases
      FROM release_feed GROUP BY ALL) n USING (country_code, indicator_code, year)
