SELECT days.rate_date, days.currency, known.rate_per_eur,
       known.rate_date IS DISTINCT FROM days.rate_date AS is_filled
FROM (
    SELECT currency, CAST(unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY)) AS DATE) AS rate_date
    FROM rate_snapshot
    GROUP BY currency
) days
ASOF LEFT JOIN (SELECT DISTINCT * FROM rate_snapshot WHERE NOT isnan(rate_per_eur)) known
    ON days.currency = known.currency AND days.rate_date >= known.rate_date
