SELECT seller_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month, count(*) AS order_items,
       CAST(sum(price_eur) AS DECIMAL(22, 2)) AS revenue_eur,
       round(10000 * sum(handover_on_time) / count(handover_on_time)) / 10000 AS supplier_otd,
       count(*) FILTER (handover_on_time = 0) AS late_handovers,
       round(100 * sum(seller_processing_days) / count(seller_processing_days)) / 100 AS avg_seller_processing_days,
       round(10000 * sum(is_complaint) / count(is_complaint)) / 10000 AS complaint_rate
FROM fact_order_items
GROUP BY seller_id, month
