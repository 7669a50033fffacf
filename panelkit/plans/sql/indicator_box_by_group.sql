WITH q AS (
  SELECT indicator_code, income_group, count(*) AS n, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM latest_recent GROUP BY indicator_code, income_group
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.indicator_code, f.income_group, CAST(f.n AS BIGINT) AS n,
       least(f.q1, min(CASE WHEN v.value >= lf AND v.value <= uf THEN v.value END)) AS whisker_low,
       f.q1, f.median, f.q3,
       greatest(f.q3, max(CASE WHEN v.value >= lf AND v.value <= uf THEN v.value END)) AS whisker_high,
       CAST(count(*) FILTER (WHERE v.value < lf OR v.value > uf) AS BIGINT) AS n_outliers
FROM f JOIN latest_recent v USING (indicator_code, income_group)
GROUP BY f.indicator_code, f.income_group, f.n, f.q1, f.median, f.q3
