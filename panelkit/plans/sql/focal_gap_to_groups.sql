SELECT g.indicator_code, g.year, g.income_group, f.mean AS focal_value, g.mean AS group_mean, g.sd AS group_sd,
       f.mean - g.mean AS gap,
       CASE WHEN g.sd IS NOT NULL AND g.sd <> 0 THEN (f.mean - g.mean) / g.sd END AS z
FROM group_trend_decade g
JOIN group_trend_decade f ON f.indicator_code = g.indicator_code AND f.year = g.year AND f.income_group = 'Brazil'
WHERE g.income_group IN ('High income', 'Upper middle income', 'Lower middle income', 'Low income')
