WITH v AS (SELECT income_group, value FROM latest_recent WHERE indicator_code = 'SL.TLF.0714.ZS'),
q AS (
  SELECT income_group, count(*) AS n, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY income_group
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q),
e AS (
  SELECT v.income_group,
         min(CASE WHEN value >= lf AND value <= uf THEN value END) AS min_in,
         max(CASE WHEN value >= lf AND value <= uf THEN value END) AS max_in,
         count(*) FILTER (WHERE value < lf OR value > uf) AS n_out
  FROM v JOIN f USING (income_group) GROUP BY v.income_group
)
SELECT g.income_group, CAST(g.position AS INTEGER) AS position, CAST(coalesce(f.n, 0) AS BIGINT) AS n,
       least(f.q1, e.min_in) AS whisker_low, f.q1, f.median, f.q3,
       greatest(f.q3, e.max_in) AS whisker_high, CAST(e.n_out AS BIGINT) AS n_outliers
FROM (VALUES ('Brazil', 1), ('High income', 2), ('Upper middle income', 3),
             ('Lower middle income', 4), ('Low income', 5)) g(income_group, position)
LEFT JOIN f USING (income_group) LEFT JOIN e USING (income_group)
