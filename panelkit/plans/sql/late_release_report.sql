SELECT release_id, country_code, indicator_code, year, released_at, newest_earlier_released_at FROM (
  SELECT *, max(released_at) OVER (PARTITION BY country_code, indicator_code, year ORDER BY release_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_earlier_released_at
  FROM release_feed
) WHERE newest_earlier_released_at > released_at
