WITH pop AS (
  SELECT country_code, year, avg(value) AS pop FROM filled_recent
  WHERE indicator_code = 'SP.POP.TOTL' GROUP BY country_code, year
)
SELECT e.income_group, e.indicator_code,
       CASE e.indicator_code WHEN 'SE.PRM.NENR' THEN 'Primary Education'
                             WHEN 'SE.SEC.NENR' THEN 'Secondary Education'
                             WHEN 'SE.TER.ENRR' THEN 'Tertiary Education' END AS label,
       e.year, CAST(count(*) AS BIGINT) AS n, sum(e.value * p.pop) / sum(p.pop) AS weighted_mean,
       sum(p.pop) AS population,
       CAST(CASE e.income_group WHEN 'Brazil' THEN 1 WHEN 'High income' THEN 2 WHEN 'Upper middle income' THEN 3
            WHEN 'Lower middle income' THEN 4 WHEN 'Low income' THEN 5 END AS INTEGER) AS position
FROM filled_recent e JOIN pop p ON e.country_code = p.country_code AND e.year = p.year
WHERE e.indicator_code IN ('SE.PRM.NENR', 'SE.SEC.NENR', 'SE.TER.ENRR') AND p.pop > 0
GROUP BY e.income_group, e.indicator_code, e.year
