SELECT category, month, count(*) AS suppliers, CAST(sum(revenue) AS DECIMAL(22, 2)) AS revenue_eur,
       sum(share * share) AS hhi, 1 / hhi AS effective_suppliers
FROM (SELECT category, month, sum(price_eur) AS revenue,
             CAST(revenue AS DOUBLE) / sum(sum(price_eur)) OVER (PARTITION BY category, month) AS share
      FROM labelled_items
      WHERE seller_id IS NOT NULL AND month IS NOT NULL AND price_eur > 0
      GROUP BY category, month, seller_id)
GROUP BY category, month
