WITH revised AS (
    SELECT rate_date, coalesce(feed.rate_per_eur, stored.rate_per_eur) AS rate, max(rate_date) OVER () AS last_day
    FROM published_sales_rates stored
    FULL JOIN (FROM rate_snapshot_export WHERE currency = 'BRL') feed USING (rate_date)
), restated AS (
    SELECT purchase_date, price_eur,
           CASE WHEN purchase_date <= last_day
                THEN TRY_CAST(round(TRY_CAST(price_brl / nullif(rate, 0) AS DECIMAL(30, 10)), 2) AS DECIMAL(12, 2))
           END AS price
    FROM fact_order_items
    ASOF LEFT JOIN (FROM revised WHERE NOT isnan(rate)) ON purchase_date >= rate_date
    WHERE purchase_date IS NOT NULL
)
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, count(*) AS order_items,
       count(*) FILTER (price IS DISTINCT FROM price_eur) AS changed_items,
       CAST(coalesce(sum(price_eur), 0) AS DECIMAL(22, 2)) AS revenue_eur,
       CAST(coalesce(sum(price), 0) AS DECIMAL(22, 2)) AS restated_eur,
       CAST(restated_eur - revenue_eur AS DECIMAL(22, 2)) AS difference_eur
FROM restated
GROUP BY month
