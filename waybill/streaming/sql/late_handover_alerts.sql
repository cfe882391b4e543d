SELECT DISTINCT order_id, seller_id, shipping_limit_ts, delivered_carrier_ts,
       date_diff('second', shipping_limit_ts, delivered_carrier_ts) AS seconds_late
FROM safe_cast
JOIN typed_changes USING (order_id)
WHERE delivered_carrier_ts > shipping_limit_ts
