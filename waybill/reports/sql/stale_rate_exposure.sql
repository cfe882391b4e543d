SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
       CASE WHEN purchase_date <= (SELECT max(rate_date) FROM published_sales_rates) AND rate_per_eur != 0
            THEN CAST(purchase_date - rate_date AS INTEGER) END AS rate_age_days,
       count(*) AS order_items, CAST(sum(price_eur) AS DECIMAL(22, 2)) AS revenue_eur,
       CAST(sum(price_brl) AS DECIMAL(22, 2)) AS revenue_brl
FROM fact_order_items
ASOF LEFT JOIN (FROM published_sales_rates WHERE NOT isnan(rate_per_eur)) ON purchase_date >= rate_date
GROUP BY month, rate_age_days
