-- Scaling before dividing keeps an exact half exact, so that it rounds up.
SELECT CAST(date_trunc('week', purchase_date) AS DATE) AS week_start, count(*) AS orders,
       round(10000 * sum(is_canceled) / count(is_canceled)) / 10000 AS cancellation_rate,
       round(10000 * sum(delivery_on_time) / count(delivery_on_time)) / 10000 AS customer_otd,
       count(*) FILTER (delivery_on_time = 0) AS late_orders,
       round(100 * sum(lead_time_days) / count(lead_time_days)) / 100 AS avg_lead_time_days,
       round(10000 * sum(is_complaint) / count(is_complaint)) / 10000 AS complaint_rate
FROM fact_orders
GROUP BY week_start
