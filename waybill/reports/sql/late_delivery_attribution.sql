SELECT month, cause, count(*) AS late_orders, CAST(sum(days_late) AS BIGINT) AS total_days_late,
       max(days_late) AS max_days_late, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share_of_late
FROM (SELECT CAST(date_trunc('month', o.purchase_date) AS DATE) AS month, days_late,
             CASE WHEN bool_or(handover_on_time = 0) THEN 'supplier'
                  WHEN sum(handover_on_time) = count(*) THEN 'carrier' ELSE 'unclear' END AS cause
      FROM fact_orders o
      LEFT JOIN fact_order_items i ON o.order_id = i.order_id
      WHERE o.delivery_on_time = 0
      GROUP BY o.order_id, month, days_late)
GROUP BY month, cause
