SELECT order_id, order_item_id, CAST(purchase_ts AS DATE) AS purchase_date, fx_brl_per_eur, price_brl, price_eur
FROM clean_order_items
JOIN clean_orders USING (order_id)
