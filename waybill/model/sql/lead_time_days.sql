SELECT order_id, purchase_ts, delivered_customer_ts,
       CASE WHEN delivered_customer_ts >= purchase_ts
            THEN CAST(date_diff('day', purchase_ts, delivered_customer_ts) AS INTEGER) END AS lead_time_days
FROM clean_orders
