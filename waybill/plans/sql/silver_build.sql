SELECT table_name, row_count, CAST(len(filled) AS INTEGER) AS column_count,
       CAST(row_count * len(filled) - list_sum(filled) AS BIGINT) AS null_values
FROM (
    SELECT table_name, counts[1] AS row_count, counts[2:] AS filled
    FROM (SELECT 'silver_fx_daily', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM fx_daily)
          UNION ALL
          SELECT 'silver_orders', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM clean_orders)
          UNION ALL
          SELECT 'silver_order_items', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM clean_order_items)
          UNION ALL
          SELECT 'silver_order_reviews', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM review_summary)
          UNION ALL
          SELECT 'silver_products', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM clean_products)
          UNION ALL
          SELECT 'silver_customers', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM clean_customers)
          UNION ALL
          SELECT 'silver_sellers', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM clean_sellers)
          UNION ALL
          SELECT 'dq_results', [*COLUMNS(*)] FROM (SELECT count(*), count(COLUMNS(*)) FROM check_results)
    ) tables(table_name, counts)
)
