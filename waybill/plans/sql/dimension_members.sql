WITH mentions AS (
    SELECT 'dim_customer' AS table_name, customer_id AS member_id, state AS name, true AS is_listed FROM clean_customers
    UNION ALL SELECT 'dim_seller', seller_id, state, true FROM clean_sellers
    UNION ALL SELECT 'dim_product', product_id, category, true FROM clean_products
    UNION ALL SELECT 'dim_date', strftime(day, '%Y-%m-%d'), strftime(date_trunc('week', day), '%Y-%m-%d'), true
    FROM (SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS day
          FROM fact_orders)
    UNION ALL SELECT 'dim_customer', customer_id, NULL, false FROM fact_orders
    UNION ALL SELECT unnest(['dim_customer', 'dim_seller', 'dim_product', 'dim_date']), NULL, NULL, true
    UNION ALL BY NAME
    SELECT unnest(['dim_customer', 'dim_seller', 'dim_product', 'dim_date']) AS table_name, false AS is_listed,
           unnest([customer_id, seller_id, product_id, CAST(purchase_date AS VARCHAR)]) AS member_id,
           1 AS item, price_eur
    FROM fact_order_items
)
SELECT table_name, member_id, coalesce(min(name) FILTER (member_id IS NOT NULL), 'unknown') AS label,
       NOT bool_or(is_listed) AS is_inferred, count(item) AS order_items,
       CAST(coalesce(sum(price_eur), 0) AS DECIMAL(22, 2)) AS revenue_eur
FROM mentions
GROUP BY table_name, member_id
