WITH q AS (
  SELECT indicator_code, income_group, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM latest_recent GROUP BY indicator_code, income_group
)
SELECT v.country_code, v.income_group, v.indicator_code, v.value AS latest_value,
       q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence
FROM latest_recent v JOIN q USING (indicator_code, income_group)
WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)
