SELECT o.order_id, customer_id, order_status, CAST(purchase_ts AS DATE) AS purchase_date, estimated_delivery_date,
       CAST(delivered_customer_ts AS DATE) AS delivered_date,
       CAST(order_status = 'delivered' AS INTEGER) AS is_delivered,
       CAST(order_status IN ('canceled', 'unavailable') AS INTEGER) AS is_canceled,
       CAST(delivered_date <= estimated_delivery_date AS INTEGER) AS delivery_on_time,
       CAST(CASE WHEN delivered_customer_ts >= purchase_ts THEN delivered_date - purchase_date END AS INTEGER)
           AS lead_time_days,
       CAST(delivered_date - estimated_delivery_date AS INTEGER) AS days_late,
       review_score_min, CAST(review_score_min <= 2 AS INTEGER) AS is_complaint,
       coalesce(t.item_count, 0) AS item_count, coalesce(t.order_value_brl, 0) AS order_value_brl,
       coalesce(t.order_value_eur, 0) AS order_value_eur, coalesce(t.freight_brl, 0) AS freight_brl
FROM clean_orders o
LEFT JOIN review_summary r ON o.order_id = r.order_id
LEFT JOIN order_totals t ON o.order_id = t.order_id
