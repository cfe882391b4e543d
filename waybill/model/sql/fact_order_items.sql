SELECT i.order_id, order_item_id, product_id, seller_id, f.customer_id, f.order_status, purchase_date,
       price_brl, i.freight_brl, price_eur, freight_eur,
       CAST(delivered_carrier_ts <= shipping_limit_ts AS INTEGER) AS handover_on_time,
       CAST(CASE WHEN delivered_carrier_ts >= approved_ts
                 THEN CAST(delivered_carrier_ts AS DATE) - CAST(approved_ts AS DATE) END AS INTEGER)
           AS seller_processing_days,
       delivery_on_time, review_score_min, is_complaint
FROM clean_order_items i
JOIN clean_orders o ON i.order_id = o.order_id
JOIN fact_orders f ON i.order_id = f.order_id
