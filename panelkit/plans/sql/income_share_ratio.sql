SELECT h.income_group, h.year, CAST(count(*) AS BIGINT) AS n_pairs,
       avg(CASE WHEN l.value <> 0 THEN h.value / l.value END) AS mean_ratio,
       max(CASE WHEN l.value <> 0 THEN h.value / l.value END) AS max_ratio
FROM filled_decade h JOIN filled_decade l ON h.country_code = l.country_code AND h.year = l.year
WHERE h.indicator_code = 'SI.DST.05TH.20' AND l.indicator_code = 'SI.DST.FRST.20'
GROUP BY h.income_group, h.year
