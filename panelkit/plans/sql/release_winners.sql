-- The winning release of every cell: latest publication, then larger id.
SELECT country_code, indicator_code, year, release_id, action, value, released_at FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code, year
                               ORDER BY released_at DESC, release_id DESC) AS rn
  FROM release_feed
) WHERE rn = 1
