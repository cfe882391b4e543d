SELECT seller_id, CAST(date_trunc('week', purchase_date) AS DATE) AS week_start, count(*) AS order_items,
       CAST(sum(price_brl) AS DECIMAL(22, 2)) AS revenue_brl, CAST(sum(price_eur) AS DECIMAL(22, 2)) AS revenue_eur
FROM fact_order_items
WHERE purchase_date IS NOT NULL
GROUP BY seller_id, week_start
