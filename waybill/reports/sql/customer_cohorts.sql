WITH purchases AS (
    SELECT buyer, purchase_date, order_value_eur,
           CAST(date_trunc('month', first(purchase_date) OVER own) AS DATE) AS cohort_month,
           CASE first(delivery_on_time) OVER own WHEN 1 THEN 'on_time' WHEN 0 THEN 'late' ELSE 'unknown' END
               AS first_delivery
    FROM fact_orders
    JOIN customer_attributes USING (customer_id)
    WHERE order_id IS NOT NULL AND purchase_date IS NOT NULL AND buyer IS NOT NULL
    WINDOW own AS (PARTITION BY buyer ORDER BY purchase_date, order_id)
)
SELECT cohort_month, first_delivery, CAST(date_diff('month', cohort_month, purchase_date) AS INTEGER) AS months_since,
       count(DISTINCT buyer) AS active_buyers, CAST(sum(order_value_eur) AS DECIMAL(22, 2)) AS revenue_eur,
       cohort_buyers, active_buyers / cohort_buyers AS retention
FROM (SELECT *, count(DISTINCT buyer) OVER (PARTITION BY cohort_month, first_delivery) AS cohort_buyers FROM purchases)
GROUP BY cohort_month, first_delivery, months_since, cohort_buyers
