SELECT week_start, count(*) AS orders, round(10000 * sum(canceled) / count(canceled)) / 10000 AS cancellation_rate,
       round(10000 * sum(on_time) / count(on_time)) / 10000 AS customer_otd,
       count(*) FILTER (on_time = 0) AS late_orders, round(100 * sum(days) / count(days)) / 100 AS avg_lead_time_days
FROM (SELECT CAST(date_trunc('week', purchase_ts) AS DATE) AS week_start,
             CAST(order_status IN ('canceled', 'unavailable') AS INTEGER) AS canceled,
             CAST(CAST(delivered_customer_ts AS DATE) <= estimated_delivery_date AS INTEGER) AS on_time,
             CASE WHEN delivered_customer_ts >= purchase_ts
                  THEN date_diff('day', purchase_ts, delivered_customer_ts) END AS days
      FROM live_orders
      WHERE purchase_ts IS NOT NULL)
GROUP BY week_start
