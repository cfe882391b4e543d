SELECT CAST(COLUMNS(*) AS DECIMAL(22, 2))
FROM (SELECT sum(price_brl) AS revenue_brl, sum(price_eur) AS revenue_eur,
             sum(price_brl) FILTER (purchase_date BETWEEN '2017-01-01' AND '2018-08-31') AS period_revenue_brl,
             sum(price_eur) FILTER (purchase_date BETWEEN '2017-01-01' AND '2018-08-31') AS period_revenue_eur
      FROM fact_order_items)
