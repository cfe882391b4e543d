SELECT seller_id,
       CAST(unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS DATE) AS purchase_date
FROM fact_order_items
GROUP BY seller_id
