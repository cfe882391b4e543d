SELECT * FROM typed_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY customer_id NULLS LAST, order_status NULLS LAST, purchase_ts NULLS LAST, approved_ts NULLS LAST,
             delivered_carrier_ts NULLS LAST, delivered_customer_ts NULLS LAST, estimated_delivery_date NULLS LAST
) = 1
