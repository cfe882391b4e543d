SELECT order_id, delivered_customer_ts, estimated_delivery_date,
       CAST(delivered_customer_ts < estimated_delivery_date + INTERVAL 1 DAY AS INTEGER) AS delivery_on_time
FROM clean_orders
