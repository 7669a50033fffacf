-- The revision feed with codes trimmed and upper-cased, resent copies once.
SELECT DISTINCT ON (release_id) release_id, upper(trim(country_code)) AS country_code,
       upper(trim(indicator_code)) AS indicator_code, year, value, action, released_at, source_file
FROM observation_releases
