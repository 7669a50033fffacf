SELECT * FROM decade_columns WHERE indicator_code IN ('SE.PRM.NENR', 'SE.SEC.NENR', 'SE.TER.ENRR')
