SELECT DISTINCT rate_date, rate_per_eur
FROM rate_snapshot
WHERE currency = 'BRL' AND rate_date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
