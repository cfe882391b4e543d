SELECT product_id, units, revenue_eur,
       CASE WHEN sum(revenue_eur) OVER ranking - revenue_eur < 0.8 * sum(revenue_eur) OVER () THEN 'A'
            WHEN sum(revenue_eur) OVER ranking - revenue_eur < 0.95 * sum(revenue_eur) OVER () THEN 'B'
            ELSE 'C' END AS abc_class,
       list_stddev_pop(demand) / list_avg(demand) AS demand_cv,
       CASE WHEN round(demand_cv, 12) <= 0.5 THEN 'X' WHEN round(demand_cv, 12) <= 1 THEN 'Y' ELSE 'Z' END AS xyz_class
FROM (SELECT product_id, count(*) AS units, CAST(sum(price_eur) AS DECIMAL(22, 2)) AS revenue_eur,
             list_resize(map_values(histogram(date_trunc('month', purchase_date))), 20, 0) AS demand
      FROM fact_order_items
      WHERE product_id IS NOT NULL AND price_eur > 0 AND purchase_date BETWEEN '2017-01-01' AND '2018-08-31'
      GROUP BY product_id)
WINDOW ranking AS (ORDER BY revenue_eur DESC, product_id)
