SELECT DISTINCT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,
       times[1] AS purchase_ts, times[2] AS approved_ts, times[3] AS delivered_carrier_ts,
       times[4] AS delivered_customer_ts,
       TRY_CAST(regexp_extract(order_estimated_delivery_date, '^\d{4}-\d\d-\d\d') AS DATE) AS estimated_delivery_date,
       change_id, commit_ts, arrived_ts, change_type
FROM (
    SELECT *, [TRY_CAST(regexp_extract(t, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP)
               FOR t IN [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                         order_delivered_customer_date]] AS times
    FROM order_changes
)
