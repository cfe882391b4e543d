SELECT measure, month, CASE WHEN abs(value) < 1 THEN 0 ELSE sign(value) * (floor(log2(abs(value))) + 1) END AS bin
FROM (SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
             unnest(['price_brl', 'freight_brl', 'seller_processing_days']) AS measure,
             unnest([price_brl, freight_brl, seller_processing_days]) AS value
      FROM fact_order_items
      WHERE purchase_date IS NOT NULL)
