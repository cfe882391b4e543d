WITH months AS (
    SELECT seller_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM labelled_items
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
)
SELECT seller_id, month, count(*) FILTER (age = 0) AS order_items,
       CAST(coalesce(sum(price_eur) FILTER (age <= 2), 0) AS DECIMAL(22, 2)) AS revenue_eur_3m,
       round(10000 * sum(flag) FILTER (age <= 2) / count(flag) FILTER (age <= 2)) / 10000 AS otd_3m,
       round(10000 * sum(flag) FILTER (age IN (3, 4, 5)) / count(flag) FILTER (age IN (3, 4, 5))) / 10000
           AS otd_prior_3m,
       otd_3m < otd_prior_3m AS is_declining
FROM (SELECT m.*, date_diff('month', i.month, m.month) AS age, price_eur, handover_on_time AS flag
      FROM months m
      JOIN labelled_items i ON i.seller_id = m.seller_id AND i.month <= m.month)
GROUP BY seller_id, month
