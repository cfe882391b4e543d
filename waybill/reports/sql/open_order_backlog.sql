SELECT day, count(purchase_date) AS open_orders, count(*) FILTER (estimated_delivery_date <= day) AS overdue_orders,
       CAST(coalesce(sum(order_value_eur), 0) AS DECIMAL(22, 2)) AS open_value_eur
FROM (SELECT CAST(unnest(generate_series(DATE '2017-01-01', DATE '2018-08-31', INTERVAL 1 DAY)) AS DATE) AS day)
LEFT JOIN (FROM fact_orders
           WHERE is_canceled IS DISTINCT FROM 1 AND (is_delivered IS DISTINCT FROM 1 OR delivered_date IS NOT NULL))
    ON purchase_date <= day AND coalesce(delivered_date, DATE '9999-12-31') > day
GROUP BY day
