SELECT product_id, price_eur,
       CASE WHEN purchase_date BETWEEN '2017-09-18' AND '2018-09-16'
                 AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable') THEN purchase_date END AS demand_day
FROM fact_order_items
WHERE product_id IS NOT NULL
