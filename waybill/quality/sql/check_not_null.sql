SELECT table_name, 'not_null:' || column_name AS check_name, 'Completeness' AS dimension,
       total_rows - filled AS failed_rows, total_rows, filled = total_rows AS passed
FROM (SELECT 'raw_orders' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM raw_orders
      UNION ALL BY NAME
      SELECT 'raw_order_items' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM raw_order_items
      UNION ALL BY NAME
      SELECT 'raw_order_reviews' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM raw_order_reviews)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
