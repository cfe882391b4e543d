SELECT * EXCLUDE (leads), leads[(len(leads) + 1) // 2] AS median_lead_days,
       leads[(9 * len(leads) + 9) // 10] AS p90_lead_days
FROM (SELECT seller_state, customer_state, CAST(sum(items) AS BIGINT) AS order_items,
             CAST(coalesce(sum(freight), 0) AS DECIMAL(22, 2)) AS freight_brl, count(*) AS orders,
             round(10000 * sum(delivery_on_time) / count(delivery_on_time)) / 10000 AS customer_otd,
             list(lead_time_days ORDER BY lead_time_days) FILTER (lead_time_days IS NOT NULL) AS leads
      FROM (SELECT seller_state, customer_state, order_id, count(*) AS items, sum(freight_brl) AS freight
            FROM labelled_items
            GROUP BY ALL)
      JOIN fact_orders USING (order_id)
      GROUP BY seller_state, customer_state)
