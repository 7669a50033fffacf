WITH late AS (SELECT release_id FROM late_release_report),
r AS (SELECT DISTINCT ON (release_id) * FROM observation_releases)
SELECT f.source_file, f.n_rows, d.n_releases, f.n_rows - d.n_releases AS n_resent, d.n_late,
       d.first_released_at, d.last_released_at
FROM (SELECT source_file, CAST(count(*) AS BIGINT) AS n_rows FROM observation_releases GROUP BY source_file) f
JOIN (SELECT r.source_file, CAST(count(*) AS BIGINT) AS n_releases,
             CAST(count(late.release_id) AS BIGINT) AS n_late,
             min(r.released_at) AS first_released_at, max(r.released_at) AS last_released_at
      FROM r LEFT JOIN late ON r.release_id = late.release_id GROUP BY r.source_file) d USING (source_file)
