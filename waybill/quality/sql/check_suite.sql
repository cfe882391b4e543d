SELECT TIMESTAMP '2018-09-17 03:00:00' AS run_ts, *, failed_rows = 0 AS passed
FROM (
    SELECT unnest([1, 2, 3, 4, 5]) AS check_id, 'order_items' AS table_name,
           unnest(['not_null:price_eur', 'unique:order_id+product_id', 'range:freight_brl[0,None]',
                   'Freight above price', 'Item number below 1']) AS check_name,
           unnest(['Completeness', 'Uniqueness', 'Validity', 'Consistency', 'Validity']) AS dimension,
           unnest([count(*) - count(price_eur), count(*) - count(DISTINCT [order_id, product_id]),
                   count(*) FILTER (freight_brl < 0), count(*) FILTER (freight_brl > price_brl),
                   count(*) FILTER (order_item_id < 1)]) AS failed_rows,
           count(*) AS total_rows
    FROM clean_order_items
)
