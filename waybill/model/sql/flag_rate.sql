SELECT order_status, count(delivery_on_time) AS measured_orders,
       round(10000 * sum(delivery_on_time) / count(delivery_on_time)) / 10000 AS customer_otd,
       count(is_complaint) AS reviewed_orders,
       round(10000 * sum(is_complaint) / count(is_complaint)) / 10000 AS complaint_rate
FROM fact_orders
GROUP BY order_status
