-- Shares of both groups at every value of either, for each pair.
WITH v AS (SELECT indicator_code, income_group, value FROM filled_decade WHERE year = 2019),
size AS (SELECT indicator_code, income_group, count(*) AS n FROM v GROUP BY ALL),
pair AS (SELECT a.indicator_code, a.income_group AS group_a, b.income_group AS group_b, a.n AS n_a, b.n AS n_b
         FROM size a JOIN size b ON a.indicator_code = b.indicator_code AND a.income_group < b.income_group),
step AS (
  SELECT p.indicator_code, p.group_a, p.group_b, v.value, sum(CASE WHEN v.income_group = p.group_a THEN 1 ELSE 0 END) AS a,
         sum(CASE WHEN v.income_group = p.group_b THEN 1 ELSE 0 END) AS b
  FROM pair p JOIN v ON v.indicator_code = p.indicator_code AND v.income_group IN (p.group_a, p.group_b) GROUP BY ALL
),
gap AS (
  SELECT indicator_code, group_a, group_b, coalesce(lead(value) OVER w - value, 0) AS width,
         abs(sum(a) OVER w / n_a - sum(b) OVER w / n_b) AS gap
  FROM step JOIN pair USING (indicator_code, group_a, group_b)
  WINDOW w AS (PARTITION BY indicator_code, group_a, group_b ORDER BY value)
)
SELECT indicator_code, group_a, group_b, n_a, n_b, max(gap) AS max_gap, sum(gap * width) AS distance
FROM gap JOIN pair USING (indicator_code, group_a, group_b) GROUP BY ALL
