SELECT currency, make_date(year(rate_date), 1, 1) AS period_start, count(*) AS published_days,
       avg(rate_per_eur) AS avg_rate_per_eur
FROM (SELECT DISTINCT * FROM rate_snapshot)
WHERE year(rate_date) IN (2017, 2018) AND month(rate_date) <= 8 AND NOT isnan(rate_per_eur)
GROUP BY currency, period_start
