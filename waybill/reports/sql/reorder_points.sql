-- The window has 364 days, and 1.6448... is the normal distribution's 95th percentile.
SELECT product_id, demand_units, demand_units / 364 AS demand_mean, sqrt(demand_variance) AS demand_sd,
       coalesce(received, 0) AS restocks, lead_mean, sqrt(lead_variance) AS lead_sd,
       if(demand_units = 0, 0, 1.6448536269514722 * sqrt(lead_mean * demand_variance + demand_mean ^ 2 * lead_variance))
           AS safety_stock,
       CAST(if(demand_units = 0, 0, ceil(demand_mean * lead_mean + safety_stock - 1e-9)) AS BIGINT) AS reorder_point,
       unit_eur, safety_stock * unit_eur AS safety_stock_eur
FROM (SELECT product_id, count(demand_day) AS demand_units, avg(price_eur) AS unit_eur,
             coalesce(list_sum([n * n FOR n IN map_values(histogram(demand_day))]), 0) / 364 - (demand_units / 364) ^ 2
                 AS demand_variance
      FROM product_demand
      GROUP BY product_id)
LEFT JOIN (SELECT product_id, count(*) AS received, avg(received_date - ordered_date) AS lead_mean,
                  var_pop(received_date - ordered_date) AS lead_variance
           FROM (SELECT DISTINCT * FROM restock_orders WHERE received_date BETWEEN ordered_date AND '2018-09-16')
           GROUP BY product_id) USING (product_id)
