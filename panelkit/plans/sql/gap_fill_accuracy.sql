-- Leave-one-out error of the two gap-filling methods per indicator. Each observed
-- cell of a series with two or more observations is held out; its series is
-- refitted from the remaining cells directly, the other series keep their sums.
WITH obs AS (
  SELECT rid, indicator_code, year, value FROM long_decade WHERE value IS NOT NULL
), series AS (
  SELECT rid, indicator_code, count(*) AS n,
         coalesce(regr_sxx(value, year), 0) AS sxx, coalesce(regr_sxy(value, year), 0) AS sxy
  FROM obs GROUP BY rid, indicator_code
), totals AS (
  SELECT indicator_code, count(*) FILTER (WHERE n >= 2) AS n_series,
         sum(sxx) AS tot_sxx, sum(sxy) AS tot_sxy
  FROM series GROUP BY indicator_code
), held AS (
  SELECT h.rid, h.indicator_code, h.year, h.value
  FROM obs h JOIN series s ON s.rid = h.rid WHERE s.n >= 2
), rest AS (
  SELECT h.rid, h.indicator_code, h.year AS held_year, h.value AS held_value,
         avg(o.year) AS rest_mt, avg(o.value) AS rest_my,
         coalesce(regr_sxx(o.value, o.year), 0) AS rest_sxx,
         coalesce(regr_sxy(o.value, o.year), 0) AS rest_sxy,
         arg_max(o.value, o.year) FILTER (WHERE o.year < h.year) AS before_value,
         arg_min(o.value, o.year) FILTER (WHERE o.year > h.year) AS after_value
  FROM held h JOIN obs o ON o.rid = h.rid AND o.year <> h.year
  GROUP BY h.rid, h.indicator_code, h.year, h.value
), errors AS (
  SELECT r.indicator_code, t.n_series,
         coalesce(r.before_value, r.after_value) - r.held_value AS ec,
         r.rest_my + (CASE WHEN t.tot_sxx - s.sxx + r.rest_sxx > 1e-9
                           THEN (t.tot_sxy - s.sxy + r.rest_sxy) / (t.tot_sxx - s.sxx + r.rest_sxx)
                           ELSE 0 END) * (r.held_year - r.rest_mt) - r.held_value AS em
  FROM rest r JOIN series s ON s.rid = r.rid JOIN totals t ON t.indicator_code = r.indicator_code
)
SELECT indicator_code, max(n_series) AS n_series, count(*) AS n_cells,
       avg(abs(ec)) AS carried_mae, avg(abs(em)) AS model_mae,
       sqrt(avg(ec * ec)) AS carried_rmse, sqrt(avg(em * em)) AS model_rmse,
       count(*) FILTER (WHERE abs(em) < abs(ec) * (1 - 1e-9)) AS n_model_better
FROM errors GROUP BY indicator_code
