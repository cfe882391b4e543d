SELECT week_start, orders, customer_otd, late_orders
FROM weekly_kpis
WHERE is_analysis_period AND customer_otd IS NOT NULL
ORDER BY customer_otd, week_start
LIMIT 1
