SELECT week_start, orders, revenue_eur, customer_otd
FROM weekly_kpis
WHERE week_start IS NOT NULL AND revenue_eur IS NOT NULL
ORDER BY revenue_eur DESC, week_start
LIMIT 1
