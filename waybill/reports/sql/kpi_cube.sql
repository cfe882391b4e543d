SELECT CAST(grouping(quarter, category, customer_state) AS INTEGER) AS rollup_id, quarter, category, customer_state,
       count(*) AS order_items, count(DISTINCT order_id) AS orders, count(DISTINCT seller_id) AS active_suppliers,
       CAST(sum(price_eur) AS DECIMAL(22, 2)) AS revenue_eur,
       round(10000 * sum(handover_on_time) / count(handover_on_time)) / 10000 AS supplier_otd
FROM (SELECT *, CAST(date_trunc('quarter', purchase_date) AS DATE) AS quarter FROM labelled_items)
GROUP BY CUBE (quarter, category, customer_state)
HAVING count(*) > 0
