SELECT order_id, count(*) AS item_count, CAST(sum(price_brl) AS DECIMAL(22, 2)) AS order_value_brl,
       CAST(sum(price_eur) AS DECIMAL(22, 2)) AS order_value_eur,
       CAST(sum(freight_brl) AS DECIMAL(22, 2)) AS freight_brl
FROM clean_order_items
GROUP BY order_id
