SELECT order_id, order_status, is_delivered, is_canceled FROM fact_orders
