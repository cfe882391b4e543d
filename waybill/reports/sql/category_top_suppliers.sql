SELECT category, month,
       CAST(row_number() OVER (market ORDER BY sum(price_eur) DESC, seller_id) AS INTEGER) AS position,
       seller_id, CAST(sum(price_eur) AS DECIMAL(22, 2)) AS revenue_eur,
       CAST(sum(price_eur) AS DOUBLE) / sum(sum(price_eur)) OVER market AS revenue_share,
       count(*) OVER market AS suppliers
FROM labelled_items
WHERE seller_id IS NOT NULL AND month IS NOT NULL AND price_eur > 0
GROUP BY category, month, seller_id
WINDOW market AS (PARTITION BY category, month)
QUALIFY position <= 3
