SELECT order_id, order_item_id, approved_ts, delivered_carrier_ts,
       CASE WHEN delivered_carrier_ts >= approved_ts
            THEN CAST(date_diff('day', approved_ts, delivered_carrier_ts) AS INTEGER) END AS seller_processing_days
FROM order_lines
JOIN clean_orders USING (order_id)
