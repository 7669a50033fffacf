-- Mean filled quintile share per group, quintile and year, and its absolute
-- change from the previous year present.
SELECT income_group, indicator_code, year, mean,
       abs(mean - lag(mean) OVER (PARTITION BY income_group, indicator_code ORDER BY year)) AS abs_change
FROM (
  SELECT income_group, indicator_code, year, avg(value) AS mean
  FROM filled_decade
  WHERE indicator_code IN ('SI.DST.FRST.20', 'SI.DST.02ND.20', 'SI.DST.03RD.20',
                           'SI.DST.04TH.20', 'SI.DST.05TH.20')
    AND value IS NOT NULL
  GROUP BY income_group, indicator_code, year
)
