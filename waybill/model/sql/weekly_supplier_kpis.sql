SELECT CAST(date_trunc('week', purchase_date) AS DATE) AS week_start, count(*) AS order_items,
       CAST(sum(price_eur) AS DECIMAL(22, 2)) AS revenue_eur, CAST(sum(price_brl) AS DECIMAL(22, 2)) AS revenue_brl,
       round(10000 * sum(handover_on_time) / count(handover_on_time)) / 10000 AS supplier_otd,
       count(*) FILTER (handover_on_time = 0) AS late_handovers,
       round(100 * sum(seller_processing_days) / count(seller_processing_days)) / 100 AS avg_seller_processing_days,
       count(DISTINCT seller_id) AS active_suppliers
FROM fact_order_items
GROUP BY week_start
