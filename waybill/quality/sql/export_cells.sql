-- One row per value of an export, with the whole row that it belongs to and that row's id, if it has one.
SELECT table_name, key_value, record, unnest(json_keys(record)) AS column_name,
       unnest(json_extract_string(record, '$.*')) AS text, generate_subscripts(json_keys(record), 1) AS column_no
FROM (SELECT 'raw_orders', order_id, to_json(t) FROM raw_orders t
      UNION ALL SELECT 'raw_order_items', NULL, to_json(t) FROM raw_order_items t
      UNION ALL SELECT 'raw_order_reviews', review_id, to_json(t) FROM raw_order_reviews t
      UNION ALL SELECT 'raw_customers', customer_id, to_json(t) FROM raw_customers t
      UNION ALL SELECT 'raw_sellers', seller_id, to_json(t) FROM raw_sellers t
      UNION ALL SELECT 'raw_products', product_id, to_json(t) FROM raw_products t
) records(table_name, key_value, record)
