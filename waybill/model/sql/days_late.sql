SELECT order_id, delivered_date, estimated_delivery_date, days_late FROM fact_orders
