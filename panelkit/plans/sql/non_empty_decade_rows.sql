SELECT * FROM decade_columns
WHERE coalesce(x2010, x2011, x2012, x2013, x2014, x2015, x2016, x2017, x2018, x2019) IS NOT NULL
