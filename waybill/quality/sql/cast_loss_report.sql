WITH outcomes AS (
    SELECT table_name, column_name, text, count(record) AS n,
           text IS NOT NULL AND CASE kind
               WHEN 'time' THEN
                   TRY_CAST(regexp_extract(text, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) IS NULL
               WHEN 'day' THEN TRY_CAST(regexp_extract(text, '^\d{4}-\d\d-\d\d') AS DATE) IS NULL
               WHEN 'count' THEN TRY_CAST(regexp_extract(text, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) IS NULL
               ELSE TRY_CAST(regexp_extract(text, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)
                             AS DECIMAL(12, 2)) IS NULL END AS lost
    FROM (VALUES ('raw_orders', 'order_purchase_timestamp', 'time'),
                 ('raw_orders', 'order_approved_at', 'time'),
                 ('raw_orders', 'order_delivered_carrier_date', 'time'),
                 ('raw_orders', 'order_delivered_customer_date', 'time'),
                 ('raw_orders', 'order_estimated_delivery_date', 'day'),
                 ('raw_order_items', 'order_item_id', 'count'),
                 ('raw_order_items', 'shipping_limit_date', 'time'),
                 ('raw_order_items', 'price', 'money'),
                 ('raw_order_items', 'freight_value', 'money'),
                 ('raw_order_reviews', 'review_score', 'count'),
                 ('raw_products', 'product_weight_g', 'count')) parsed(table_name, column_name, kind)
    LEFT JOIN export_cells USING (table_name, column_name)
    GROUP BY table_name, column_name, kind, text
)
SELECT table_name, column_name, CAST(sum(n) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(n) FILTER (text IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(coalesce(sum(n) FILTER (lost), 0) AS BIGINT) AS invalid_rows,
       first(text ORDER BY n DESC, text) FILTER (lost) AS top_invalid_value,
       coalesce(max(n) FILTER (lost), 0) AS top_invalid_rows
FROM outcomes
GROUP BY table_name, column_name
