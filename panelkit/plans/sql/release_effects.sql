-- Releases that took effect: of several for a cell at one instant, the largest id.
SELECT country_code, indicator_code, year, released_at, release_id,
       CASE WHEN action = 'upsert' THEN value END AS value,
       lead(released_at) OVER (PARTITION BY country_code, indicator_code, year ORDER BY released_at) AS valid_to
FROM (SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year, released_at
                                   ORDER BY release_id DESC) AS rn FROM release_feed)
WHERE rn = 1
