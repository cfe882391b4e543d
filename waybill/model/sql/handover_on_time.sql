SELECT order_id, order_item_id, shipping_limit_ts, delivered_carrier_ts,
       CAST(delivered_carrier_ts <= shipping_limit_ts AS INTEGER) AS handover_on_time
FROM order_lines
JOIN clean_orders USING (order_id)
