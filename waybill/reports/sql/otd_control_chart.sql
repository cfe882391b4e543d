WITH weeks AS (
    SELECT coalesce(c.state, 'unknown') AS customer_state,
           CAST(date_trunc('week', purchase_date) AS DATE) AS week_start, count(*) AS n, sum(delivery_on_time) AS k
    FROM fact_orders
    LEFT JOIN customer_attributes c USING (customer_id)
    WHERE purchase_date IS NOT NULL AND delivery_on_time IS NOT NULL
    GROUP BY ALL
)
SELECT customer_state, week_start, n AS measured_orders, k / n AS otd, base_k / base_n AS baseline_otd,
       sqrt(baseline_otd * (1 - baseline_otd) / n) AS sigma,
       CASE WHEN gap * gap <= 9 * base_k * (base_n - base_k) * n THEN 'normal'
            WHEN gap < 0 THEN 'low' WHEN gap > 0 THEN 'high' END AS signal
FROM (SELECT w.*, sum(b.n) AS base_n, sum(b.k) AS base_k, w.k * sum(b.n) - sum(b.k) * w.n AS gap
      FROM weeks w
      LEFT JOIN weeks b ON b.customer_state = w.customer_state AND w.week_start - b.week_start BETWEEN 7 AND 56
      GROUP BY w.customer_state, w.week_start, w.n, w.k)
