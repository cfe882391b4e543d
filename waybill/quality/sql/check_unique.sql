SELECT table_name, 'unique:' || key AS check_name, 'Uniqueness' AS dimension, total_rows - keys AS failed_rows,
       total_rows, keys = total_rows AS passed
FROM (SELECT 'raw_orders', 'order_id', count(DISTINCT [order_id]), count(*) FROM raw_orders
      UNION ALL
      SELECT 'raw_order_items', 'order_id+order_item_id', count(DISTINCT [order_id, order_item_id]), count(*)
      FROM raw_order_items
      UNION ALL
      SELECT 'raw_order_reviews', 'review_id+order_id', count(DISTINCT [review_id, order_id]), count(*)
      FROM raw_order_reviews
      UNION ALL SELECT 'raw_customers', 'customer_id', count(DISTINCT [customer_id]), count(*) FROM raw_customers
      UNION ALL SELECT 'raw_sellers', 'seller_id', count(DISTINCT [seller_id]), count(*) FROM raw_sellers
      UNION ALL SELECT 'raw_products', 'product_id', count(DISTINCT [product_id]), count(*) FROM raw_products
) counts(table_name, key, keys, total_rows)
