SELECT order_id, purchase_ts, approved_ts, delivered_carrier_ts, delivered_customer_ts FROM typed_orders
