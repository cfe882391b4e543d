SELECT checks.*, (SELECT count(*) FROM check_failures f WHERE f.check_id = checks.check_id) AS failed_rows,
       total_rows, NOT EXISTS (FROM check_failures f WHERE f.check_id = checks.check_id) AS passed
FROM (VALUES (1, 'orders', 'Delivered order without delivery date', 'Completeness'),
             (2, 'orders', 'Order without any item', 'Completeness'),
             (3, 'orders', 'Order without review', 'Completeness'),
             (4, 'orders', 'Purchase timestamp not convertible', 'Validity'),
             (5, 'orders', 'Handed to carrier before approval', 'Consistency'),
             (6, 'orders', 'Handed to carrier before purchase', 'Consistency'),
             (7, 'orders', 'Delivered to customer before carrier pickup', 'Consistency'),
             (8, 'orders', 'Not delivered, but delivery date set', 'Consistency'),
             (9, 'order_items', 'Price missing or <= 0', 'Validity'),
             (10, 'order_reviews', 'Duplicate review_id rows', 'Uniqueness'),
             (11, 'products', 'Product without category', 'Completeness'),
             (12, 'products', 'Category missing in translation file', 'Completeness'),
             (13, 'order_items', 'Item with unknown seller', 'Integrity')
) checks(check_id, table_name, check_name, dimension)
JOIN (SELECT 'orders' AS table_name, count(*) AS total_rows FROM clean_orders
      UNION ALL SELECT 'order_items', count(*) FROM order_lines
      UNION ALL SELECT 'order_reviews', count(*) FROM raw_order_reviews
      UNION ALL SELECT 'products', count(*) FROM clean_products) USING (table_name)
