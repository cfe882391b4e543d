SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, i.currency, count(rate_per_eur) AS converted_items,
       count(*) - count(rate_per_eur) AS unconverted_items, fsum(price_eur * rate_per_eur) AS revenue
FROM (SELECT purchase_date, price_eur, unnest((SELECT list(DISTINCT currency) FROM rate_snapshot)) AS currency
      FROM fact_order_items
      WHERE purchase_date IS NOT NULL AND price_eur IS NOT NULL) i
LEFT JOIN (FROM forward_fill_by_key WHERE isfinite(rate_per_eur) AND rate_per_eur > 0) r
    ON r.currency = i.currency AND r.rate_date = i.purchase_date
GROUP BY month, i.currency
