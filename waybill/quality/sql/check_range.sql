SELECT table_name, check_name, 'Validity' AS dimension, failed_rows, total_rows, failed_rows = 0 AS passed
FROM (SELECT 'order_items', 'range:price_brl[0,None]', count(*) FILTER (price_brl < 0), count(*) FROM order_lines
      UNION ALL
      SELECT 'order_items', 'range:freight_brl[None,100]', count(*) FILTER (freight_brl > 100), count(*)
      FROM order_lines
      UNION ALL
      SELECT 'order_reviews', 'range:review_score_min[1,5]', count(*) FILTER (review_score_min NOT BETWEEN 1 AND 5),
             count(*)
      FROM review_summary
      UNION ALL
      SELECT 'products', 'range:weight_g[1,50000]', count(*) FILTER (weight_g NOT BETWEEN 1 AND 50000), count(*)
      FROM clean_products
) counts(table_name, check_name, failed_rows, total_rows)
