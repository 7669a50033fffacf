-- Base cells with the winning releases applied.
SELECT b.country_code, b.indicator_code, b.year, b.value,
       CAST(NULL AS BIGINT) AS release_id, CAST(NULL AS TIMESTAMP) AS released_at
FROM base_cells b
WHERE NOT EXISTS (SELECT 1 FROM release_winners w WHERE w.country_code = b.country_code
                  AND w.indicator_code = b.indicator_code AND w.year = b.year)
UNION ALL
SELECT country_code, indicator_code, year, value, release_id, released_at
FROM release_winners WHERE action = 'upsert' AND value IS NOT NULL
