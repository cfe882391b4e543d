WITH placed AS (
    SELECT CAST(purchase_ts AS DATE) AS day, count(*) AS n FROM clean_orders WHERE day IS NOT NULL GROUP BY day
), days AS (
    SELECT day, coalesce(n, 0) AS orders
    FROM (SELECT CAST(unnest(generate_series(min(day), DATE '2018-09-16', INTERVAL 1 DAY)) AS DATE) AS day FROM placed)
    FULL JOIN placed USING (day)
)
SELECT day, orders, usual_orders,
       CASE WHEN day >= '2018-09-17' THEN 'after export'
            WHEN abs(orders - usual_orders) > greatest(4 * sqrt(usual_orders + 1), usual_orders / 4)
            THEN if(orders < usual_orders, 'low', 'high') ELSE 'normal' END AS signal
FROM (SELECT *, (SELECT median(e.orders) FROM days e
                 WHERE d.day - e.day IN (7, 14, 21, 28, 35) AND d.day < '2018-09-17') AS usual_orders
      FROM days d)
