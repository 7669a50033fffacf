SELECT b.country_code, b.indicator_code, b.year, b.value, CAST(NULL AS BIGINT) AS release_id,
       CAST(NULL AS TIMESTAMP) AS valid_from,
       (SELECT min(r.released_at) FROM release_feed r WHERE r.country_code = b.country_code
        AND r.indicator_code = b.indicator_code AND r.year = b.year) AS valid_to
FROM base_cells b
UNION ALL
SELECT country_code, indicator_code, year, value, release_id, released_at, valid_to FROM release_effects
