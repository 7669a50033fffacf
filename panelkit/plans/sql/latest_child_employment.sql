SELECT country_code, income_group, value AS children_employment
FROM latest_recent WHERE indicator_code = 'SL.TLF.0714.ZS'
