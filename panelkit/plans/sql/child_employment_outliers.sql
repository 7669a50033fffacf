WITH v AS (SELECT country_code, income_group, value FROM latest_recent WHERE indicator_code = 'SL.TLF.0714.ZS'),
q AS (
  SELECT income_group, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY income_group
)
SELECT v.country_code, v.income_group, v.value AS children_employment, q.q1, q.q3
FROM v JOIN q USING (income_group)
WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)
