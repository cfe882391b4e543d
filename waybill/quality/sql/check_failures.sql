SELECT unnest([CASE WHEN order_status = 'delivered' AND delivered_customer_ts IS NULL THEN 1 END,
               CASE WHEN NOT EXISTS (FROM raw_order_items i WHERE i.order_id = o.order_id) THEN 2 END,
               CASE WHEN NOT EXISTS (FROM raw_order_reviews r WHERE r.order_id = o.order_id) THEN 3 END,
               CASE WHEN purchase_ts IS NULL THEN 4 END,
               CASE WHEN delivered_carrier_ts < approved_ts THEN 5 END,
               CASE WHEN delivered_carrier_ts < purchase_ts THEN 6 END,
               CASE WHEN delivered_customer_ts < delivered_carrier_ts THEN 7 END,
               CASE WHEN order_status <> 'delivered' AND delivered_customer_ts IS NOT NULL THEN 8 END]) AS check_id,
       'orders' AS table_name, order_id AS entity_id, CAST(NULL AS INTEGER) AS order_item_id
FROM clean_orders o
UNION ALL
SELECT unnest([CASE WHEN price_brl IS NULL OR price_brl <= 0 THEN 9 END,
               CASE WHEN NOT EXISTS (FROM raw_sellers s WHERE s.seller_id = l.seller_id) THEN 13 END]),
       'order_items', order_id, order_item_id
FROM order_lines l
UNION ALL
SELECT CASE WHEN row_number() OVER (PARTITION BY review_id) > 1 THEN 10 END, 'order_reviews', review_id, NULL
FROM raw_order_reviews
UNION ALL
SELECT unnest([CASE WHEN category = 'unknown' THEN 11 END, CASE WHEN category_not_translated = 1 THEN 12 END]),
       'products', product_id, NULL
FROM clean_products
