SELECT order_id,
       TRY_CAST(regexp_extract(order_item_id, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS order_item_id,
       product_id, seller_id,
       TRY_CAST(regexp_extract(shipping_limit_date, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP)
           AS shipping_limit_ts,
       amounts[1] AS price_brl, amounts[2] AS freight_brl
FROM (
    SELECT *, [TRY_CAST(regexp_extract(a, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DECIMAL(12, 2))
               FOR a IN [price, freight_value]] AS amounts
    FROM raw_order_items
)
