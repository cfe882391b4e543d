SELECT 'orders' AS table_name, 'order:' || names[earlier] || '<=' || names[later] AS check_name,
       'Consistency' AS dimension, count(*) FILTER (times[later] < times[earlier]) AS failed_rows,
       count(times) AS total_rows, failed_rows = 0 AS passed
FROM (SELECT *, ['purchase_ts', 'approved_ts', 'delivered_carrier_ts', 'delivered_customer_ts'] AS names
      FROM (VALUES (1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)) pairs(earlier, later))
LEFT JOIN (SELECT [purchase_ts, approved_ts, delivered_carrier_ts, delivered_customer_ts] AS times FROM clean_orders)
    ON true
GROUP BY check_name
