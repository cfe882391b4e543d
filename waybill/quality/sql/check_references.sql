SELECT table_name, 'reference:' || key AS check_name, 'Integrity' AS dimension, total_rows - found AS failed_rows,
       total_rows, found = total_rows AS passed
FROM (SELECT 'raw_order_items', 'order_id', count(*) FILTER (order_id IN (SELECT order_id FROM raw_orders)), count(*)
      FROM raw_order_items
      UNION ALL
      SELECT 'raw_order_items', 'product_id', count(*) FILTER (product_id IN (SELECT product_id FROM raw_products)),
             count(*)
      FROM raw_order_items
      UNION ALL
      SELECT 'raw_order_items', 'seller_id', count(*) FILTER (seller_id IN (SELECT seller_id FROM raw_sellers)),
             count(*)
      FROM raw_order_items
      UNION ALL
      SELECT 'raw_order_reviews', 'order_id', count(*) FILTER (order_id IN (SELECT order_id FROM raw_orders)), count(*)
      FROM raw_order_reviews
      UNION ALL
      SELECT 'raw_orders', 'customer_id', count(*) FILTER (customer_id IN (SELECT customer_id FROM raw_customers)),
             count(*)
      FROM raw_orders
) counts(table_name, key, found, total_rows)
