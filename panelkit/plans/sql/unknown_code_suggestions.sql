-- Every unknown code compared with every known one.
WITH known AS (
  SELECT DISTINCT 'economy' AS kind, nullif(trim(country_code), '') AS code FROM economies
  UNION SELECT DISTINCT 'indicator', nullif(trim(series_code), '') FROM indicator_series
),
facts AS (SELECT DISTINCT * REPLACE (trim(country_code) AS country_code, trim(indicator_code) AS indicator_code,
                                     trim(country_name) AS country_name, trim(indicator_name) AS indicator_name) FROM indicator_facts),
feed AS (SELECT DISTINCT ON (release_id) * FROM observation_releases),
used AS (
  SELECT 'economy' AS kind, country_code AS code, 1 AS f, 0 AS r FROM facts
  UNION ALL SELECT 'indicator', indicator_code, 1, 0 FROM facts
  UNION ALL SELECT 'economy', trim(country_code), 0, 1 FROM feed
  UNION ALL SELECT 'indicator', upper(trim(indicator_code)), 0, 1 FROM feed
),
unknown AS (SELECT kind, code, sum(f) AS n_facts, sum(r) AS n_releases FROM used u
            WHERE code <> '' AND NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = u.kind AND k.code = u.code) GROUP BY kind, code),
pairs AS (SELECT u.kind, u.code, k.code AS known, lower(u.code) = lower(k.code) AS same FROM unknown u
          JOIN known k ON k.kind = u.kind AND damerau_levenshtein(lower(u.code), lower(k.code)) <= 1),
best AS (SELECT kind, code, known FROM pairs p
         WHERE same OR NOT EXISTS (SELECT 1 FROM pairs q WHERE q.kind = p.kind AND q.code = p.code AND q.same))
SELECT u.kind, u.code, CAST(u.n_facts AS BIGINT) AS n_facts, CAST(u.n_releases AS BIGINT) AS n_releases, count(b.known) AS n_candidates,
       CASE WHEN count(b.known) = 1 THEN min(b.known) END AS suggestion
FROM unknown u LEFT JOIN best b USING (kind, code) GROUP BY u.kind, u.code, u.n_facts, u.n_releases
