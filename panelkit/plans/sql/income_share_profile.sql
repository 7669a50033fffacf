WITH grid AS (
  SELECT g.income_group, g.position, q.indicator_code, q.label, q.label_position
  FROM (VALUES ('Brazil', 1), ('High income', 2), ('Upper middle income', 3),
               ('Lower middle income', 4), ('Low income', 5)) g(income_group, position),
       (VALUES ('SI.DST.05TH.20', 'Highest 20%', 1), ('SI.DST.04TH.20', 'Fourth 20%', 2),
               ('SI.DST.03RD.20', 'Third 20%', 3), ('SI.DST.02ND.20', 'Second 20%', 4),
               ('SI.DST.FRST.20', 'Lowest 20%', 5)) q(indicator_code, label, label_position)
), s AS (
  SELECT income_group, indicator_code, avg(value) AS mean, stddev_samp(value) AS sd
  FROM filled_decade WHERE year = 2019 AND value IS NOT NULL
  GROUP BY income_group, indicator_code
)
SELECT grid.income_group, CAST(grid.position AS INTEGER) AS position, grid.indicator_code, grid.label,
       CAST(grid.label_position AS INTEGER) AS label_position, 2019 AS year,
       s.mean, s.sd, s.mean - s.sd AS lower, s.mean + s.sd AS upper
FROM grid LEFT JOIN s USING (income_group, indicator_code)
