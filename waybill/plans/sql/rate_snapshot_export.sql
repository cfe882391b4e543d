SELECT rate_date, currency, rate_per_eur
FROM rate_feed_parse
WHERE rate_date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
QUALIFY row_number() OVER (
    PARTITION BY currency, rate_date ORDER BY fetched_at DESC, file_name DESC, rate_per_eur DESC
) = 1
