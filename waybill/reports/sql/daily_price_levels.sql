WITH sales AS (
    SELECT product_id, category, purchase_date, min(price_brl) AS price
    FROM labelled_items
    WHERE product_id IS NOT NULL AND purchase_date IS NOT NULL AND price_brl > 0
    GROUP BY ALL
)
SELECT category, day, count(*) AS listed_products, count(*) FILTER (purchase_date < day) AS filled_products,
       CAST(avg(price) AS DOUBLE) AS avg_price_brl
FROM (SELECT product_id,
             CAST(unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS DATE) AS day
      FROM sales
      GROUP BY product_id) listed
ASOF JOIN sales ON listed.product_id = sales.product_id AND day >= purchase_date
GROUP BY category, day
