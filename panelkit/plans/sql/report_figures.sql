SELECT 'enrollment_missing' AS figure, CAST((SELECT missing_percent FROM enrollment_missing) AS DOUBLE) AS value
UNION ALL SELECT 'spending_missing', CAST((SELECT missing_percent FROM spending_missing) AS DOUBLE)
UNION ALL SELECT 'child_employment_missing', CAST((SELECT missing_percent FROM child_employment_missing) AS DOUBLE)
UNION ALL SELECT 'income_share_missing', CAST((SELECT missing_percent FROM income_share_missing) AS DOUBLE)
UNION ALL SELECT 'income_share_max_change', (SELECT max_change FROM income_share_max_change)
