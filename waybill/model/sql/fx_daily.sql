SELECT days.rate_date, known.rate_per_eur, known.rate_date IS DISTINCT FROM days.rate_date AS is_filled
FROM (
    SELECT CAST(unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY)) AS DATE) AS rate_date
    FROM published_sales_rates
) days
ASOF LEFT JOIN (SELECT * FROM published_sales_rates WHERE NOT isnan(rate_per_eur)) known
    ON days.rate_date >= known.rate_date
