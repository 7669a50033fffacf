SELECT * FROM decade_columns WHERE country_code = 'BRA' AND indicator_code = 'SE.SEC.NENR'
