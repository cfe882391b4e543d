SELECT *, failed_rows = 0 AS passed
FROM (SELECT CAST(arrived_ts AS DATE) AS arrival_date, unnest([1, 4, 5, 6, 7, 8]) AS check_id,
             unnest([count(*) FILTER (order_status = 'delivered' AND delivered_customer_ts IS NULL),
                     count(*) FILTER (purchase_ts IS NULL),
                     count(*) FILTER (delivered_carrier_ts < approved_ts),
                     count(*) FILTER (delivered_carrier_ts < purchase_ts),
                     count(*) FILTER (delivered_customer_ts < delivered_carrier_ts),
                     count(*) FILTER (order_status <> 'delivered' AND delivered_customer_ts IS NOT NULL)])
                 AS failed_rows,
             count(*) AS total_rows
      FROM typed_changes
      WHERE change_type <> 'delete'
      GROUP BY arrival_date)
