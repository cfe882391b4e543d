SELECT * FROM safe_cast
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY product_id NULLS LAST, seller_id NULLS LAST, shipping_limit_ts NULLS LAST, price_brl NULLS LAST,
             freight_brl NULLS LAST
) = 1
