SELECT CAST(COLUMNS(*) AS DECIMAL(22, 2)),
       100 * CAST(current_brl - base_brl AS DOUBLE) / nullif(base_brl, 0) AS growth_brl_pct,
       100 * CAST(current_eur - base_eur AS DOUBLE) / nullif(base_eur, 0) AS growth_eur_pct,
       growth_brl_pct - growth_eur_pct AS gap_points
FROM (SELECT sum(price_brl) FILTER (purchase_date BETWEEN '2017-01-01' AND '2017-08-31') AS base_brl,
             sum(price_brl) FILTER (purchase_date BETWEEN '2018-01-01' AND '2018-08-31') AS current_brl,
             sum(price_eur) FILTER (purchase_date BETWEEN '2017-01-01' AND '2017-08-31') AS base_eur,
             sum(price_eur) FILTER (purchase_date BETWEEN '2018-01-01' AND '2018-08-31') AS current_eur
      FROM fact_order_items)
