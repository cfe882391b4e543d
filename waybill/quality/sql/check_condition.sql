SELECT *, failed_rows = 0 AS passed
FROM (
    SELECT 'order_items' AS table_name,
           unnest(['Shipping limit before purchase', 'Shipping limit after promised day']) AS check_name,
           'Consistency' AS dimension,
           unnest([count(*) FILTER (shipping_limit_ts < purchase_ts),
                   count(*) FILTER (shipping_limit_ts >= estimated_delivery_date + INTERVAL 1 DAY)]) AS failed_rows,
           count(*) AS total_rows
    FROM order_lines
    JOIN clean_orders USING (order_id)
)
