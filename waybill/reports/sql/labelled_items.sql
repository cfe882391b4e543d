SELECT i.*, CAST(date_trunc('month', purchase_date) AS DATE) AS month, coalesce(p.category, 'unknown') AS category,
       coalesce(c.state, 'unknown') AS customer_state, c.buyer,
       coalesce((SELECT min(state) FROM clean_sellers s WHERE s.seller_id = i.seller_id), 'unknown') AS seller_state
FROM fact_order_items i
LEFT JOIN product_categories p ON i.product_id = p.product_id
LEFT JOIN customer_attributes c ON i.customer_id = c.customer_id
